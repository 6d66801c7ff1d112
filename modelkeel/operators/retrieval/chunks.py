"""Split documents and table descriptions into text chunks for embedding."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import collect_in_order, alias_sql_exprs
from modelkeel.functions.markup import document_text, document_title
from modelkeel.functions.text import token_windows, decode_utf8, words
from modelkeel.operators.core.frames import (
    create_literal_table,
    stack,
    union_all,
    with_columns_evaluated_once,
)
from modelkeel.operators.core.ordering import top_per_group

Embedder = Callable[[list[str]], np.ndarray]
"""Maps a list of texts to an embedding matrix with one row per text."""


@dataclass(frozen=True)
class ChunkingSettings:
    """Accepted file ``extensions``, and the chunk ``size`` and ``overlap`` in words."""

    extensions: Sequence[str] = (".md", ".txt", ".html", ".py")
    size: int = 768
    overlap: int = 0

    def accepts(self, path_column: str) -> Column:
        """Return whether the path in ``path_column`` has an accepted extension."""
        return F.exists(
            F.lit(list(self.extensions)), lambda suffix: F.endswith(path_column, suffix)
        )


@dataclass(frozen=True)
class LinkSettings:
    """URLs are ``base_url`` plus the path, optionally rewritten by ``(pattern, replacement)``."""

    base_url: str = ""
    rewrite: tuple[str, str] | None = None

    def url(self, path_column: str) -> Column:
        """Build the URL for the path in ``path_column``."""
        full_url = F.concat(F.lit(self.base_url), path_column)
        return F.regexp_replace(full_url, *self.rewrite) if self.rewrite else full_url


def split_into_chunks(
    df: DataFrame, keep_columns: Sequence[str], text: Column, chunking: ChunkingSettings
) -> DataFrame:
    """Return one row per chunk with ``chunk_no``, ``word_count`` and single-spaced ``content``."""
    windows = token_windows("_words", chunking.size, chunking.overlap)
    chunks_df = with_columns_evaluated_once(df, _words=words(text)).select(
        *keep_columns, F.posexplode(windows).alias("chunk_no", "window")
    )
    chunk_exprs = alias_sql_exprs(
        content="array_join(window.tokens, ' ')", word_count="size(window.tokens)"
    )
    return chunks_df.select(*keep_columns, "chunk_no", *chunk_exprs)


def parse_and_chunk_documents(
    files_df: DataFrame,
    links: LinkSettings = LinkSettings(),
    chunking: ChunkingSettings = ChunkingSettings(),
) -> DataFrame:
    """Extract and chunk text from ``(path, content)`` files, prefixing chunks with the title."""
    decoded_df = files_df.where(chunking.accepts("path")).withColumn(
        "text", decode_utf8("content")
    )
    documents_df = decoded_df.withColumns(
        {
            "source": F.col("path"),
            "url": links.url("path"),
            "title": document_title("path", "text"),
        }
    )
    chunks_df = split_into_chunks(
        documents_df,
        ["source", "url", "title"],
        document_text("path", "text"),
        chunking,
    )
    content = F.concat_ws("\n", "title", "content").alias("content")
    return chunks_df.select("source", "chunk_no", "url", "title", content, "word_count")


def embedding_of(text: str, embedder: Embedder, batch_size: int) -> Column:
    """Embed the ``text`` column, passing at most ``batch_size`` texts per embedder call."""

    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            embedding_batches = (
                embedder(list(batch)) for batch in batched(texts, batch_size)
            )
            yield pd.Series(
                [
                    row
                    for matrix in embedding_batches
                    for row in np.asarray(matrix, np.float32)
                ]
            )

    return F.pandas_udf(embed, "array<float>").asNondeterministic()(text)


def describe_tables(
    tables: Mapping[str, DataFrame], num_samples: int = 3, max_length: int = 100
) -> DataFrame:
    """Describe each table column with its type and, for strings, its most frequent values."""
    keys = ["table_name", "column_name"]
    columns_df = create_literal_table(
        next(iter(tables.values())).sparkSession,
        [
            (table, column, i, dtype)
            for table, df in tables.items()
            for i, (column, dtype) in enumerate(df.dtypes)
        ],
        "table_name string, column_name string, position int, data_type string",
    )
    value_dfs = [columns_df.select(*keys, F.lit("").alias("value")).limit(0)]
    for name, df in tables.items():
        if string_columns := {
            column: column for column, dtype in df.dtypes if dtype == "string"
        }:
            value_dfs.append(
                stack(
                    df, [F.lit(name).alias("table_name")], string_columns, "column_name"
                )
            )
    counts_df = union_all(value_dfs).dropna().groupBy(*keys, "value").count()
    top_values_df = (
        top_per_group(counts_df, keys, [F.desc("count"), "value"], num_samples)
        .groupBy(*keys)
        .agg(
            collect_in_order(F.substring("value", 1, max_length), "place").alias(
                "common"
            )
        )
    )
    content_sql = """format_string('Table %s has a column %s of type %s.', table_name, column_name,
        data_type) || coalesce(' Typical values: "' || array_join(common, '", "') || '".', '')"""
    return columns_df.join(top_values_df, keys, "left").select(
        *keys,
        "position",
        *alias_sql_exprs(
            sample_values="coalesce(common, array())", content=content_sql
        ),
    )
