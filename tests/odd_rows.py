"""Valid edge-case rows for every input table. All data, including the malformed CSV lines, is synthetic."""

from datetime import datetime
from math import inf, nan

LARGE_INT = 2**62
HEADER = "lead_id,company_name,type_of_business,facebook_likes,twitter_followers,website,phone_number,contact,sale"
NOON = datetime(2025, 2, 3, 12)
LATE = datetime(2025, 2, 3, 23, 59, 59, 999_999)

LINES = [
    HEADER + "\r",
    '1,"Quote ""and"", comma",bakery,-0,007,"NA","0123456789","",TRUE\r',
    "1,resent \\ with backslash, padded ,,,,,,NA",
    "-9223372036854775808,smallest id,,2147483647,,,,,FALSE",
    "9223372036854775808,id too large,,,,,,,FALSE",
    "2,likes too large,,2147483648,,,,,FALSE",
    "+3,plus sign,,,,,,,FALSE",
    " 4,padded id,,,,,,,FALSE",
    "٥,other digits,,,,,,,FALSE",
    "6,lower-case label,,,,,,,true",
    "NA,no id,,,,,,,TRUE",
    '7,bare "quote",,,,,,,TRUE',
    '8,"text after"quote,,,,,,,TRUE',
    '9,"unclosed,,,,,,,TRUE',
    "10,one too many,,,,,,,TRUE,",
    "11,two returns,,,,,,,TRUE\r\r",
    '"12","' + 'a""' * 20_000 + '",,1.5e3,,,,,"TRUE"',
    "",
    "\r",
    ",,,,,,,,",
]

EDGE_CASE_ROWS = {
    "leads": [
        *[(-1, None, None, None, None, None, None, None, None, "train")] * 3,
        (-2, "", "", 0, 0, "", "", "", True, "train"),
        (-3, "NA", "NA_Val", 2**31 - 1, -5, "com", "7", "Owner", False, "train"),
        (
            -4,
            ' a,"b"\\\n\\" ',
            "other",
            1,
            1,
            "\norg.net",
            "TEL 1",
            "owner",
            True,
            "train",
        ),
        (-5, "#comment", "🚀", 1, 1, "network.org", "tel 1", "manager", False, "train"),
        (-6, '""', "ﬁ", None, 3, "x.COM", "`a.b", "other", None, "train"),
        (
            LARGE_INT,
            "carriage\rreturn\r\n",
            "only in test",
            5,
            None,
            "orgcom",
            "🚀🚀🚀🚀",
            "owner",
            None,
            "test",
        ),
    ],
    "lead_lines": [
        (LARGE_INT, 1, HEADER),
        *[(-1, line_no, line) for line_no, line in enumerate(LINES, start=1)],
    ],
    "lead_calls": [
        (-1, -2, None, NOON, "owner", True),
        (-2, -3, None, NOON, "owner", True),
        *[(-3, -3, LATE, NOON, None, None)] * 2,
        (-4, -3, LATE, LATE, "manager", True),
        (LARGE_INT, None, LATE, LATE, "other", True),
    ],
    "incomes": [
        *[(-1, None, None, None, 100.0, "train")] * 2,
        (-2, 1, 1, -7, inf, "train"),
        (-3, 1, 1, -7, -inf, "test"),
        (-4, 1, 1, -7, 0.0, "test"),
        (-5, LARGE_INT, LARGE_INT, LARGE_INT, nan, "test"),
        (-6, LARGE_INT, LARGE_INT, LARGE_INT, -50.0, "test"),
        (-7, -1, -1, -1, 1234.5, "train"),
        (LARGE_INT, None, None, None, None, "test"),
    ],
    "geo_cities": [
        (-1, -1, None, 25_001),
        (-2, None, "", 10_000),
        (-7, LARGE_INT, "Nowhere", -1),
    ],
    "geo_regions": [(-1, LARGE_INT, None)],
    "geo_countries": [(-1, None)],
    "dart_throws": [
        (-1, -0.0, -0.0, "Brelda", "train"),
        (-2, -0.5, -0.0, None, "test"),
        (-3, inf, 0.0, "Brelda", "train"),
        (-4, 0.0, -inf, "Brelda", "test"),
        (-5, 0.275, -0.6, "Osquin", "train"),
        (-6, 0.25, 0.0, "only in test", "test"),
        (LARGE_INT, 40.0, -70.0, "Brelda", "test"),
    ],
    "stair_images": [
        (-1, 0, 0, 0, 0, None, "train"),
        (-2, 255, 255, 0, 0, 1, "test"),
        (LARGE_INT, 0, 0, 255, 255, 0, "train"),
    ],
    "flowers": [
        (-1, None, None, None, None, "dorsanthe", "train"),
        (-2, inf, -inf, nan, None, "only in test", "test"),
        (LARGE_INT, None, None, None, None, None, "test"),
    ],
    "job_titles": [
        (-1, None, "finance"),
        (-2, "SALES sales\tSales x_1 ½½ 🚀🚀🚀", "NA"),
        (-3, "a b", ""),
        (-4, "𝒜𝒜 ﬁﬁ éé one\x0btwo\x0cthree", "sales"),
        (LARGE_INT, "neverseenagain " * 3_000, None),
    ],
    "games": [
        (-1, None, None, None, None, None, None, "train"),
        (-2, "", 1, True, True, True, True, "train"),
        (-3, "never labelled", 5, True, False, True, None, "train"),
        (LARGE_INT, "🚀", 99, False, False, False, None, "test"),
    ],
    "embeddings": [
        (-1, None, 1),
        (-2, [0.1] * 63, 1),
        (-3, [0.1] * 63 + [nan], 1),
        (-4, [0.1] * 63 + [None], 1),
        (-5, [0.1] * 64, None),
        *[(LARGE_INT + i, [0.125] * 64, i % 2) for i in range(15)],
    ],
}
