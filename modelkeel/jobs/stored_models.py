"""Batch inference over a table of vectors using a stored classifier.

A model is a folder of artifacts with a ``model.json`` manifest listing its ``classes`` and the
``shape`` of one input. Executors read the files directly, so the model is never serialized into a task.
"""

import pickle
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from math import prod

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.errors import NoDataError
from modelkeel.functions.vectors import is_valid_vector
from modelkeel.operators.core.frames import run_concurrently
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.scoring.tensors import (
    TIMING_COLUMNS,
    TensorModel,
    predict_tensors,
)
from modelkeel.sources.files import make_file_reader
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.tables import write_jsonl
from modelkeel.workspace import pin

ModelLoader = Callable[[Callable[[str], bytes]], TensorModel]
"""Builds a model, given a function that reads one of its files by name.

For each input, the model returns a ``prediction`` and ``probabilities`` in the same order as the
classes.
"""

MANIFEST_FILE = "model.json"


def save_model(
    spark: SparkSession,
    path: str,
    files: Mapping[str, bytes],
    classes: Sequence[str],
    input_shape: Sequence[int],
) -> None:
    """Save a model. The manifest is written last, so its presence marks the model as complete."""
    folder = Folder(spark, path)
    for name, content in files.items():
        folder.write_bytes(name, content)
    folder.write_json(
        MANIFEST_FILE, {"classes": list(classes), "shape": list(input_shape)}
    )


def load_pickled(read: Callable[[str], bytes]) -> TensorModel:
    """A `ModelLoader` for a trusted ``model.pkl`` that has ``predict_proba`` and ``classes_``."""
    estimator = pickle.loads(read("model.pkl"))

    def classify(inputs: np.ndarray) -> dict[str, np.ndarray]:
        probabilities = np.asarray(estimator.predict_proba(inputs), float)
        predicted_labels = np.asarray(estimator.classes_, str)[
            probabilities.argmax(axis=1)
        ]
        return {"prediction": predicted_labels, "probabilities": probabilities}

    return classify


def predict_table(
    df: DataFrame,
    model_path: str,
    output: str,
    key: str,
    vector: str,
    label: str | None = None,
    loader: ModelLoader = load_pickled,
    batch_size: int = 256,
) -> DataFrame:
    """Write ``predictions``, ``probabilities``, ``ground_truth`` and ``timings``, keyed by ``key``.

    Rows with a null, wrong-sized, zero or non-finite vector get no prediction. If the model has no
    classes, no row gets one. ``classes.json`` lists the class label for each probability.
    """
    spark = df.sparkSession
    require_columns(df, filter(None, [key, vector, label]), "the table to classify")
    model_folder = Folder(spark, model_path)
    if MANIFEST_FILE not in model_folder.entries():
        raise NoDataError(f"There is no model at {model_path}.")
    manifest = model_folder.read_json(MANIFEST_FILE)
    read_file = make_file_reader(spark, model_path)
    ground_truth = (
        (F.col(label) if label else F.lit(None)).cast("string").alias("ground_truth")
    )
    predictions = predict_tensors(
        df.select(key, vector, ground_truth),
        lambda: loader(read_file),
        vector,
        manifest["shape"],
        "prediction string, probabilities array<double>",
        batch_size,
        is_valid_vector(vector, prod(manifest["shape"]))
        & F.lit(bool(manifest["classes"])),
    )
    predictions = pin(predictions.drop(vector))
    output_dfs = {
        "predictions": predictions.select(key, "prediction"),
        "probabilities": predictions.select(key, "probabilities"),
        "ground_truth": predictions.select(key, "ground_truth"),
        "timings": predictions.select(key, *TIMING_COLUMNS),
    }
    write_tasks = (
        partial(write_jsonl, output_df, f"{output}/{name}")
        for name, output_df in output_dfs.items()
    )
    run_concurrently(spark, *write_tasks)
    Folder(spark, output).write_json("classes.json", manifest["classes"])
    return predictions
