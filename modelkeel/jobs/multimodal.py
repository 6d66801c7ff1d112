"""Job that builds classification examples from image, text and tabular features."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from modelkeel.functions.columns import fill_null
from modelkeel.functions.numbers import finite
from modelkeel.functions.text import Tokenizer, words
from modelkeel.operators.core.frames import run_concurrently
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.datasets.examples import assign_class_ids
from modelkeel.operators.datasets.records import drop_empty_rows
from modelkeel.operators.datasets.sampling import with_subset
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.tables import store, write_jsonl
from modelkeel.workspace import pin


@dataclass(frozen=True)
class Modalities:
    """Column roles for a multimodal dataset.

    Unlisted columns are treated as numerical if they have a numeric type, and categorical otherwise.
    Columns in ``keep``, such as an ID, are passed through to the examples unchanged.
    """

    label: str
    image: str
    keep: Sequence[str] = ()
    drop: Sequence[str] = ()
    numerical: Sequence[str] = ()
    categorical: Sequence[str] = ()
    text: Sequence[str] = ()

    def completed(self, df: DataFrame) -> "Modalities":
        """Return a copy with the feature types of unlisted columns inferred from the schema."""
        declared_cols = [
            self.label,
            self.image,
            *self.keep,
            *self.numerical,
            *self.categorical,
            *self.text,
        ]
        require_columns(df, declared_cols, "the labelled images")
        remaining_schema = df.drop(*declared_cols, *self.drop).schema
        numeric_cols = [
            field.name
            for field in remaining_schema
            if isinstance(field.dataType, NumericType)
        ]
        non_numeric_cols = [
            name for name in remaining_schema.names if name not in numeric_cols
        ]
        numerical = [*self.numerical, *numeric_cols]
        categorical = [*self.categorical, *non_numeric_cols]
        return replace(self, numerical=numerical, categorical=categorical)


def prepare_multimodal_examples(
    df: DataFrame, output: str, columns: Modalities, tokenize: Tokenizer = words
) -> DataFrame:
    """Write ``examples`` partitioned by subset, along with the fitted ``encodings``.

    The first 80% of images, ordered by path, go to training and the rest to validation, so no image
    is in both. Encodings are fitted on training rows only. ``label_id`` starts at 0 and is null for
    unseen labels; ``<name>_code`` starts at 1 and is 0 for null or unseen categories. Missing values
    in ``numbers`` are imputed with the column mean. ``tokens`` covers all text columns, untruncated.
    """
    columns = columns.completed(df)
    labelled_df = drop_empty_rows(df, [columns.label, columns.image])
    images = labelled_df.select(columns.image).distinct()
    image_splits = with_subset(images, [], columns.image, ["validation"])
    dataset_df = pin(labelled_df.join(image_splits, columns.image))
    train_df = dataset_df.filter("subset = 'train'")
    cols_to_encode = [columns.label, *columns.categorical]

    def fit_encoding(name: str) -> DataFrame:
        code = F.col("class_id") + (0 if name == columns.label else 1)
        class_ids = assign_class_ids(
            train_df.select(F.col(name).alias("value")), "value"
        )
        encoding_df = class_ids.select("value", code.cast("int")).toDF(
            name, f"{name}_code"
        )
        return store(encoding_df, f"{output}/encodings/{name}")

    mean_exprs = (fill_null(F.avg(finite(name)), 0.0) for name in columns.numerical)
    (_, *means), *encodings = run_concurrently(
        df.sparkSession,
        train_df.agg(F.count("*"), *mean_exprs).first,
        *(partial(fit_encoding, name) for name in cols_to_encode),
    )
    fill_values = dict(zip(columns.numerical, means, strict=True))
    Folder(df.sparkSession, output).write_json("encodings/means.json", fill_values)
    for name, encoding in zip(cols_to_encode, encodings, strict=True):
        dataset_df = dataset_df.join(encoding, name, "left")
    examples = pin(
        dataset_df.select(
            *columns.keep,
            columns.image,
            "subset",
            F.col(f"{columns.label}_code").alias("label_id"),
            *(
                fill_null(f"{name}_code", 0).alias(f"{name}_code")
                for name in columns.categorical
            ),
            F.array(
                *(fill_null(finite(name), mean) for name, mean in fill_values.items())
            )
            .cast("array<double>")
            .alias("numbers"),
            tokenize(F.concat_ws(" ", *columns.text)).alias("tokens"),
        )
    )
    write_jsonl(examples, f"{output}/examples", ["subset"])
    return examples
