"""Tests for column expressions against hand-computed results. All text is synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelkeel.errors import InvalidInputError
from modelkeel.functions import answers, distributions, latex, overlap, text, times
from modelkeel.functions.json_values import json_fields, parse_json
from modelkeel.functions.vectors import is_valid_vector
from tests.support import assert_rows


@pytest.fixture
def assert_maps(frame):
    """Assert that an expression over string column ``x`` maps each input to its expected value."""
    return lambda expression, cases: assert_rows(
        frame("x string", list(cases)).select("x", expression), list(cases.items())
    )


def test_json_fields_are_null_on_type_mismatch(assert_maps):
    schema = StructType.fromDDL(
        "s string, n double, i int, b boolean, `a.b` array<int>"
    )
    all_nulls = (None,) * 5
    cases = {
        '{"s": "x", "n": 1, "i": 2, "b": true, "a.b": [3, "4"]}': (
            "x",
            1.0,
            2,
            True,
            [3, None],
        ),
        '{"s": 1, "n": "1", "i": 2.5, "b": "true", "a.b": 3}': all_nulls,
        '{"s": "cut off': all_nulls,
        '{"s": "x"}}': all_nulls,
        "[]": all_nulls,
        None: all_nulls,
    }
    assert_maps(F.struct(*json_fields(parse_json("x"), schema)), cases)


def test_parse_utc_accepts_only_valid_timestamps(assert_maps):
    cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-01T00:15:00.25+02:00": datetime(2025, 2, 28, 22, 15, 0, 250_000),
        "1969-12-31T23:59:59.999999Z": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "2025-02-30T10:00:00Z": None,
        "2025-02-28": None,
        "n/a": None,
    }
    assert_maps(times.parse_utc("x"), cases)


def test_time_window_end_is_exclusive():
    start = datetime(2024, 12, 31, 22, 30)
    hours = times.TimeWindow(start, datetime(2025, 1, 1, 1)).hours()
    assert [timestamp.hour for timestamp in hours] == [22, 23, 0]
    assert len(times.TimeWindow(start, datetime(2025, 1, 1, 1, 0, 1)).hours()) == 4
    with pytest.raises(InvalidInputError):
        times.TimeWindow(start, start)


def test_extract_number_merges_digits_only_across_thousands_separators(assert_maps):
    first_and_last = F.array(
        answers.extract_number("x", "first"), answers.extract_number("x", "last")
    )
    cases = {
        "about 48,200 or 1 048 200.": ["48200", "1048200"],
        "3,8": ["3", "8"],
        "71 20": ["71", "20"],
        "from -.25 to +90": ["-.25", "90"],
        "none, sorry.": ["0", "0"],
        "": ["", ""],
    }
    assert_maps(first_and_last, cases)


def test_cleaning_steps_run_in_order(assert_maps):
    steps = answers.Cleaning(["So", " it is"], "|", pattern=r"<(.*)>", characters=" .")
    cases = {"Q?So it is <a\nb>.|<c>": "a\nb", " it isSo x.": "So x", None: ""}
    assert_maps(answers.clean_reply("x", steps, F.lit("Q?")), cases)
    steps = answers.Cleaning(candidates=["1.5", "1", "(2)"], number="last")
    assert_maps(
        answers.clean_reply("x", steps),
        {"(2) 1": "2", "1.5": "1.5", "125": "1", "x": ""},
    )


def test_code_completion_is_assembled_into_full_program(assert_maps):
    prompt = F.lit("import math\ndef f(a):")
    cases = {
        "return a": "import math\ndef f(a):\n    return a",
        "```\n  return a\n``` done": "import math\ndef f(a):\n\n  return a\n",
        "``` x ``` ```python\ndef f(b):\n  return b": "import math\n\ndef f(b):\n  return b",
    }
    assert_maps(
        answers.complete_program(answers.extract_code_block("x"), prompt, F.lit("f")),
        cases,
    )


def test_extracts_last_boxed_answer_from_normalized_solution(assert_maps):
    cases = {
        r"\boxed{1} so \boxed{\dfrac12 + \sqrt3^\circ}": r"\frac{1}{2} + \sqrt{3}",
        r"\boxed{\left(.5\%\right) .5}\text{ \boxed{cm}}": "(.5) 0.5",
        r"\boxed{a{b{c}}}}": "a{b{c}}",
        r"\boxed{}": "",
        r"\boxed{1} \boxed{{2}": None,
        r"\boxed 3": None,
        "{4}": None,
    }
    assert_maps(latex.extract_last_boxed(latex.normalize_solution("x")), cases)


def test_token_windows_stop_once_last_token_is_covered(frame):
    df = frame("t array<int>", [list(range(n)) for n in (0, 1, 4, 5, 7, 8)])
    starts_df = df.select(F.size("t"), text.token_windows("t", 4, 1)["start"])
    assert_rows(
        starts_df,
        [(0, None), (1, [0]), (4, [0]), (5, [0, 3]), (7, [0, 3]), (8, [0, 3, 6])],
    )


def test_overlap_counts_repeated_words(assert_maps):
    references = F.lit(["The cat, the cat sat.", "dog"])
    assert_maps(
        overlap.word_match_scores("x", references),
        {"CAT cat sat": (True, 1), "cat": (False, 0.5)},
    )
    assert_maps(
        overlap.rouge("x", references),
        {"sat the cat": (0.75, 1 / 3, 0.5), "": (0, 0, 0)},
    )


def test_vectors_are_valid_only_when_complete_finite_and_nonzero(frame):
    invalid = [[0.0, 0.0], [1.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0], None]
    valid_df = frame("v array<float>", [[0.0, -1.0], *invalid]).filter(
        is_valid_vector("v", 2)
    )
    assert_rows(valid_df, [([0.0, -1.0],)])


def test_tail_probabilities_match_published_critical_values(spark):
    critical_values = [
        (3.841459, 1),
        (5.991465, 2),
        (11.070498, 5),
        (124.342113, 100),
        (1074.679, 1000),
    ]
    p_values_df = spark.range(1).select(
        distributions.kolmogorov_tail(F.lit(1.358099)),
        distributions.normal_two_sided_tail(F.lit(-1.959964)),
        *(
            distributions.chi_squared_tail(F.lit(x), F.lit(dof))
            for x, dof in critical_values
        ),
    )
    assert list(p_values_df.first()) == pytest.approx([0.05] * 7, abs=1e-5)


def test_fisher_exact_matches_known_p_values(frame):
    df = frame(
        "a int, b int, c int, d int", [(3, 1, 1, 3), (4, 0, 0, 4), (9000, 10, 10, 9000)]
    )
    assert_rows(
        df.select(distributions.fisher_exact_p(*"abcd")), [(34 / 70,), (2 / 70,), (0,)]
    )


def test_parse_json_requires_single_value_and_allows_duplicate_keys(frame):
    # Deliberately malformed inputs that would be valid if embedded in a larger JSON document.
    malformed = [
        '[{"a":1}],"x":2',
        '{"a":1},"y":1',
        '{"a":1},2',
        '{"a":1}]',
        '{"a":1}}]',
        "{} {}",
        "",
    ]
    df = frame("text string", [' {"a":1,"x":1,"x":2}\n', *malformed, None])
    parsed_df = df.select(F.to_json(parse_json("text")).alias("json")).dropna()
    assert_rows(parsed_df, [('{"a":1,"x":2}',)])
