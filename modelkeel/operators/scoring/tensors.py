"""Batch inference on vector or tensor columns, for models that are expensive to load."""

import time
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import is_true
from modelkeel.operators.core.frames import union_all
from modelkeel.operators.core.guards import require_plain_names

TensorModel = Callable[[np.ndarray], Mapping[str, np.ndarray]]
"""Maps an input batch, stacked along the first axis, to named outputs with one entry per input."""

TIMING_COLUMNS = ("batch_size", "start_s", "end_s", "latency_ms")


def predict_tensors(
    df: DataFrame,
    load_model: Callable[[], TensorModel],
    input_col: str,
    input_shape: Sequence[int],
    output_ddl: str,
    batch_size: int,
    is_valid: Column,
) -> DataFrame:
    """Append the model outputs defined by ``output_ddl`` and the per-batch `TIMING_COLUMNS`.

    ``load_model`` runs on the executors, once per Python worker, and the model is cached across
    tasks. ``input_col`` holds flattened inputs, which are reshaped to ``input_shape`` and scored in
    batches of up to ``batch_size``. Invalid rows are kept, with nulls in the added columns.
    """
    if batch_size < 1:
        raise InvalidInputError("A batch holds at least one row.")
    result_schema = StructType.fromDDL(
        f"{output_ddl}, batch_size int, start_s double, end_s double"
    )
    require_plain_names([*df.columns, *result_schema.names, "latency_ms"])

    def make_predict_fn() -> TensorModel:
        model = load_model()

        def predict_with_timings(inputs: np.ndarray) -> dict[str, np.ndarray]:
            start, outputs = time.time(), model(inputs)
            timings = {
                "batch_size": len(inputs),
                "start_s": start,
                "end_s": time.time(),
            }
            timing_arrays = {
                name: np.full(len(inputs), value) for name, value in timings.items()
            }
            return {
                name: np.asarray((timing_arrays | outputs)[name])
                for name in result_schema.names
            }

        return predict_with_timings

    predict_udf = predict_batch_udf(
        make_predict_fn,
        return_type=result_schema,
        batch_size=batch_size,
        input_tensor_shapes=[list(input_shape)],
    )
    predictions_df = df.filter(is_valid).withColumn(
        "_outputs", predict_udf.asNondeterministic()(input_col)
    )
    predictions_df = predictions_df.select(*df.columns, "_outputs.*")
    with_latency_df = predictions_df.withColumn(
        "latency_ms", F.expr("(end_s - start_s) * 1000")
    )
    return union_all([with_latency_df, df.filter(~is_true(is_valid))])
