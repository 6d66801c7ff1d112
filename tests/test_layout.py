"""Check that package dependencies follow the layer order."""

import re
from pathlib import Path

import pytest

import modelkeel

LAYERS = ("functions", "operators", "sources", "jobs", "streaming", "plans", "cli")


@pytest.mark.parametrize("layer", LAYERS)
def test_package_does_not_import_higher_layers(layer):
    forbidden = {*LAYERS[LAYERS.index(layer) + 1 :], "llm"}
    for module in (Path(modelkeel.__file__).parent / layer).rglob("*.py"):
        imported = re.findall(
            r"^from modelkeel\.(\w+)", module.read_text("utf-8"), re.MULTILINE
        )
        assert not forbidden.intersection(imported), module
