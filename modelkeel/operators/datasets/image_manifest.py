"""Manifests for image datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.operators.core.ordering import with_position

BOX_COLUMNS = ("box_id", "label", "top_x", "top_y", "bottom_x", "bottom_y")


def image_manifest(images: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per image, with arrays of its ``||``-separated captions and bounding boxes."""
    annotations_df = boxes.groupBy(F.col("image_path").alias("image_url")).agg(
        F.sort_array(F.collect_list(F.struct(*BOX_COLUMNS))).alias("annotations")
    )
    metadata_df = images.select(
        *alias_sql_exprs(
            image_url="path",
            size_bytes="bigint(length(content))",
            license="license",
            captions="array_remove(split(coalesce(captions, ''), '[|][|]'), '')",
        )
    )
    joined_df = metadata_df.join(annotations_df, "image_url", "left")
    return joined_df.withColumn("annotations", F.coalesce("annotations", F.array()))


def build_classification_manifest(
    images: DataFrame, labels: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    """Build an ``(image_url, label)`` classification manifest from ``(path, class_id)`` labels.

    Labels with no matching image file are dropped. An id outside ``class_names`` gets a null label.
    """
    matched_df = labels.join(images, "path", "left_semi")
    return matched_df.select(
        F.col("path").alias("image_url"), class_name(class_names).alias("label")
    )


def class_name(class_names: Sequence[str]) -> Column:
    """Look up the name for a row's 0-based ``class_id``, returning null for an unknown id."""
    return F.get(F.lit(list(class_names)), F.col("class_id").try_cast("int"))


def assign_sequential_file_names(images: DataFrame) -> DataFrame:
    """Map each ``path`` to a ``file_name`` numbered in path order, preserving the extension."""
    extension = F.regexp_extract("path", r"\.[^./]*\z", 0)
    file_name = F.format_string("image_%09d%s", "position", extension).alias(
        "file_name"
    )
    return with_position(images.select("path"), [], ["path"]).select("path", file_name)
