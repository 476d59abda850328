import math

import pytest

from tablelearn.functions.categories import (
    indicator_array,
    ordinal_code,
    pattern_category,
)
from tablelearn.functions.numeric import (
    argmax_label,
    clamp,
    finite,
    logistic,
    polar_angle,
)
from tablelearn.functions.text import (
    WHITESPACE_TERMS,
    extract_integer,
    format_fraction,
    terms,
)
from tablelearn.runtime import small_table

CASES = {
    "finite": (
        "double",
        finite,
        {1.0: 1.0, math.nan: None, math.inf: None, -math.inf: None, None: None},
    ),
    "clamp": ("int", lambda x: clamp(x, 0, 5), {-1: 0, 3: 3, 9: 5, None: None}),
    "logistic": (
        "double",
        lambda x: logistic(x, height=4, slope=2, offset=1),
        {1.0: 2.0, 1e9: 4.0, -1e9: 0.0},
    ),
    "polar_angle": (
        "double",
        lambda y: polar_angle("minus_one", y),
        {0.0: math.pi, -1e-300: math.pi},
    ),
    "argmax_label": (
        "double",
        lambda x: argmax_label([x, "minus_one"], "ab"),
        {-1.0: "a", -2.0: "b", None: "b"},
    ),
    "ordinal_code": (
        "string",
        lambda x: ordinal_code(x, ["low", "high"], start=0),
        {"high": 1, "Low": None},
    ),
    "indicator_array": (
        "int",
        lambda x: indicator_array(x, 3),
        {1: [1, 0, 0], 3: [0, 0, 1], None: [0, 0, 0]},
    ),
    "pattern_category": (
        "string",
        lambda x: pattern_category(x, {"first": "b", "second": "a"}, "none", "other"),
        {"ab": "first", "a": "second", "": "other", None: "none"},
    ),
    "word_terms": ("string", terms, {"Ä-b_c ЖЖ,жж": ["b_c", "жж", "жж"], None: []}),
    "whitespace_terms": (
        "string",
        lambda x: terms(x, WHITESPACE_TERMS),
        {"R&D\ta\xa0b 🚀🚀": ["r&d", "a\xa0b"]},
    ),
    "extract_integer": (
        "string",
        lambda x: extract_integer(x, r"R(\d+)"),
        {"R12C3": 12, "C3": None},
    ),
    "format_fraction": (
        "int",
        lambda x: format_fraction(x, 1_000, 2),
        {125: "0.12", 135: "0.14", -4: "0.00"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    sql_type, expression, expected = CASES[name]
    df = small_table(
        spark,
        [(value, -1.0) for value in expected],
        f"`a value.x` {sql_type}, minus_one double",
    )
    assert [row[0] for row in df.select(expression("a value.x")).collect()] == list(
        expected.values()
    )
