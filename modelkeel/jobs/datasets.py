"""Jobs that import, sample and reshape datasets, and write them as JSON Lines."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import ColumnOrName, alias_sql_exprs, alias_columns
from modelkeel.functions.text import word_count
from modelkeel.operators.core.frames import run_concurrently, union_all
from modelkeel.operators.core.guards import require_columns, require_rows
from modelkeel.operators.datasets import prompts, table_functions
from modelkeel.operators.datasets.image_manifest import (
    class_name,
    image_manifest,
    assign_sequential_file_names,
)
from modelkeel.operators.datasets.records import drop_empty_rows, process_records
from modelkeel.operators.datasets.sampling import SamplingConfig, sample_files
from modelkeel.sources.files import write_files
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.records import read_records, write_records
from modelkeel.sources.tables import write_jsonl
from modelkeel.workspace import pin, materialize_as_parquet

logger = logging.getLogger(__name__)

FILE_KEYS = ("dataset", "split")
"""Columns that identify the benchmark file a record belongs to."""


def import_splits(
    records: DataFrame,
    output: str,
    order: str,
    datasets: Sequence[str] | None = None,
    splits: Sequence[str] | None = None,
) -> DataFrame:
    """Write one partition per selected dataset and split (default: all), and read them back."""
    for column, selected in zip(FILE_KEYS, (datasets, splits), strict=True):
        if selected is not None:
            records = records.filter(F.col(column).isin(*selected))
    write_records(
        require_rows(records, "the chosen datasets and splits"),
        output,
        [order],
        FILE_KEYS,
    )
    return read_records(records.sparkSession, output, records.schema)


def sample_datasets(
    records: DataFrame, output: str, order: str, *configs: SamplingConfig
) -> DataFrame:
    """Write one sample partition per file and config. Each config must have a unique ``style``."""
    if len({config.style for config in configs}) < len(configs):
        raise InvalidInputError("Two samples of one style would share their folders.")
    sampled = zip(
        configs, sample_files(records, FILE_KEYS, order, *configs), strict=True
    )
    samples = pin(
        union_all(df.withColumn("style", F.lit(config.style)) for config, df in sampled)
    )
    write_records(samples, output, ["line_no"], ["style", *FILE_KEYS])
    return samples


def reshape_records(
    records: DataFrame,
    output: str,
    required: Sequence[str] = (),
    fields: Mapping[str, ColumnOrName] | None = None,
    processor: Callable[[Iterator[dict]], Iterable[dict]] | None = None,
    processor_schema: str | None = None,
) -> DataFrame:
    """Drop records with an empty ``required`` column, then transform and write the rest.

    Pass either ``fields`` as column expressions, or a ``processor`` with its output schema.
    """
    if bool(fields) == bool(processor and processor_schema):
        raise InvalidInputError(
            "Give either fields, or a processor together with its schema."
        )
    non_empty = drop_empty_rows(records, required)
    if fields:
        reshaped = non_empty.select(alias_columns(fields))
    else:
        reshaped = pin(process_records(non_empty, processor, processor_schema))
    write_jsonl(require_rows(reshaped, "the reshaped records"), output)
    return reshaped


def expand_records(
    records: DataFrame, output: str, processor: table_functions.RecordProcessor
) -> DataFrame:
    """Flat-map records with a custom processor that defines the output columns, and write them."""
    expanded = pin(table_functions.expand_records(records, processor))
    write_jsonl(expanded, output)
    return expanded


def craft_prompts(
    df: DataFrame,
    example_pool: DataFrame,
    output: str,
    key: str,
    by: Sequence[str],
    shots: int,
    system: str | None = None,
    prefix: str = "",
    separator: str = "\n\n",
    seed: int = 0,
) -> DataFrame:
    """Write each row as a few-shot ``prompt`` and as chat ``messages``, with length statistics."""
    prompts_df = prompts.with_shots(df, example_pool, by, key, shots, seed).select(
        key,
        *by,
        F.col("shots.id").alias("shot_ids"),
        prompts.completion_prompt(prefix, separator).alias("prompt"),
        prompts.chat_prompt(system, prefix).alias("messages"),
        "completion",
    )
    prompts_df = pin(prompts_df.withColumn("prompt_length", word_count("prompt")))
    length_aggs = {
        f"{name}_length": f"{name}(prompt_length)" for name in ("min", "max", "avg")
    }
    summary, _ = run_concurrently(
        df.sparkSession,
        prompts_df.agg(*alias_sql_exprs(prompts="count(*)", **length_aggs)).first,
        partial(write_jsonl, prompts_df, f"{output}/prompts"),
    )
    statistics = summary.asDict()
    logger.info("Prompt statistics: %s", statistics)
    Folder(df.sparkSession, output).write_json("statistics.json", statistics)
    return prompts_df


def write_image_manifest(images: DataFrame, boxes: DataFrame, output: str) -> DataFrame:
    """Write ``images``, ``captions`` (one line per image and caption) and ``uncaptioned``."""
    manifest = pin(image_manifest(images, boxes))
    uncaptioned = manifest.filter("size(captions) = 0").select("image_url")
    captions = manifest.select("image_url", F.explode("captions").alias("label"))
    uncaptioned_count, *_ = run_concurrently(
        images.sparkSession,
        uncaptioned.count,
        partial(write_jsonl, manifest, f"{output}/images"),
        partial(write_jsonl, captions, f"{output}/captions"),
        partial(write_jsonl, uncaptioned, f"{output}/uncaptioned"),
    )
    if uncaptioned_count:
        logger.warning("%d images have no caption.", uncaptioned_count)
    return manifest


def export_labelled_images(
    images: DataFrame, output: str, class_names: Sequence[str]
) -> DataFrame:
    """Write a classification dataset: numbered files in ``images``, and their ``manifest``.

    The input needs a unique ``path``, ``content`` and ``class_id``. Returns each image's output
    file name, ``label`` and SHA-256 content hash. Images are never decoded.
    """
    require_columns(images, ["path", "content", "class_id"], "the images")
    file_names = materialize_as_parquet(assign_sequential_file_names(images))
    relative_path = F.concat(F.lit("images/"), "file_name")
    write_files(
        images.join(file_names, "path").withColumn("path", relative_path), output
    )
    metadata_columns = {
        "label": class_name(class_names),
        "hash": F.sha2("content", 256),
    }
    enriched = images.withColumns(metadata_columns)
    exported = pin(
        enriched.join(file_names, "path").selectExpr(
            "path", "file_name", "class_id", "label", "hash AS content_hash"
        )
    )
    write_jsonl(
        exported.select(relative_path.alias("image_url"), "label"), f"{output}/manifest"
    )
    return exported
