"""Image handling for chat requests whose message content is a list of text and image parts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.json_values import (
    json_array,
    json_object,
    json_string,
    parse_json,
)

# Prefixes that mark an image reference, and the placeholder logged instead of inline image data.
FILE_PREFIX = "ImageFile!"
URL_PREFIX = "ImageUrl!"
SCRUBBED = "<Encoded image data has been scrubbed>"


def resolve_images(requests: DataFrame, files: DataFrame, key_col: str) -> DataFrame:
    """Return one row per image part, with its ``sent_value`` and a redacted ``logged_value``.

    ``source`` is ``file`` for a path found in the ``(path, content)`` rows of ``files``,
    ``missing`` for an unmatched path, and otherwise ``url`` or ``inline``. URLs are not fetched.
    """
    messages = json_array(parse_json("request"), "$.messages")
    image_parts = (
        requests.select(key_col, F.posexplode(messages).alias("message_no", "message"))
        .select(
            key_col,
            "message_no",
            F.posexplode(json_array("message", "$.content")).alias("part_no", "part"),
        )
        .select(
            key_col,
            "message_no",
            "part_no",
            json_string("part", "$.image").alias("image"),
        )
        .filter("image IS NOT NULL")
    )
    path_sql = f"if(startswith(image, '{FILE_PREFIX}'), substr(image, {len(FILE_PREFIX) + 1}), NULL)"
    source_sql = f"""CASE WHEN content IS NOT NULL THEN 'file' WHEN path IS NOT NULL THEN 'missing'
        WHEN startswith(image, '{URL_PREFIX}') THEN 'url' ELSE 'inline' END"""
    return (
        image_parts.withColumn("path", F.expr(path_sql))
        .join(files.select("path", "content"), "path", "left")
        .withColumn("source", F.expr(source_sql))
        .select(
            key_col,
            "message_no",
            "part_no",
            "source",
            *alias_sql_exprs(
                sent_value=r"if(path IS NULL, image, replace(base64(content), '\r\n'))",
                logged_value=f"if(source = 'inline', '{SCRUBBED}', image)",
            ),
        )
    )


def with_images_inlined(
    requests: DataFrame, images: DataFrame, key_col: str
) -> DataFrame:
    """Inline the file contents from `resolve_images` into ``request``, preserving other fields.

    ``missing_images`` counts the paths that could not be resolved and were left unchanged.
    """
    images_per_request = images.groupBy(key_col).agg(
        *alias_sql_exprs(
            data="""map_from_entries(collect_list(struct(array(message_no, part_no), sent_value))
                FILTER (WHERE source = 'file'))""",
            missing_images="count_if(source = 'missing')",
        )
    )

    def inline_message(message: Column, message_no: Column) -> Column:
        def inline_part(part: Column, part_no: Column) -> Column:
            image_data = F.try_element_at("data", F.array(message_no, part_no))
            return _transform_field(part, "image", lambda _: image_data.cast("variant"))

        return _transform_field(
            message, "content", lambda parts: _transform_items(parts, inline_part)
        )

    body = _transform_field(
        parse_json("request"),
        "messages",
        lambda items: _transform_items(items, inline_message),
    )
    updated_cols = {
        "request": F.coalesce(F.to_json(body), "request"),
        "missing_images": F.zeroifnull("missing_images"),
    }
    return (
        requests.join(images_per_request, key_col, "left")
        .withColumns(updated_cols)
        .drop("data")
    )


def _transform_field(
    document: Column, name: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to one field of a JSON object.

    The document is returned unchanged if it is not an object or ``func`` returns null.
    """
    fields = F.transform_values(
        json_object(document),
        lambda key, value: F.coalesce(F.when(key == name, func(value)), value),
    )
    return F.coalesce(F.to_variant_object(fields), document)


def _transform_items(items: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.to_variant_object(F.transform(json_array(items), func))
