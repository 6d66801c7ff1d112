"""Batched image embedding with per-image error handling."""

from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ImageEmbedder = Callable[[list[bytes]], np.ndarray]
"""Maps a batch of encoded images to a matrix with one embedding per row. May raise."""

_RESULT_TYPE = pa.struct({"embedding": pa.list_(pa.float32()), "error": pa.string()})


def image_embedding(
    content_col: str, embedder: ImageEmbedder, batch_size: int
) -> Column:
    """Return each image's ``embedding`` or ``error``, using batches of at most ``batch_size``.

    A failed batch is bisected recursively to isolate the bad images, so the rest are still
    embedded. Connection, timeout and memory errors are not attributed to an image; they fail the
    task so that Spark retries it.
    """

    def embed_batch(images: list[bytes]) -> list[tuple]:
        try:
            embeddings = np.asarray(embedder(images), np.float32)
        except (ConnectionError, TimeoutError, MemoryError):
            raise
        except Exception as error:
            if len(images) == 1:
                return [(None, repr(error))]
            return embed_batch(images[: len(images) // 2]) + embed_batch(
                images[len(images) // 2 :]
            )
        return [(vector, None) for vector, _ in zip(embeddings, images, strict=True)]

    def embed(images: pa.Array) -> pa.Array:
        batch_results = (
            embed_batch(list(batch))
            for batch in batched(images.to_pylist(), batch_size)
        )
        return pa.array(
            [result for results in batch_results for result in results], _RESULT_TYPE
        )

    return F.arrow_udf(
        embed, "embedding array<float>, error string"
    ).asNondeterministic()(content_col)
