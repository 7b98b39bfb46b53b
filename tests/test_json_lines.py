"""Tests for reading and parsing JSON Lines. All malformed lines are synthetic."""

import gzip
import json
import random

import pytest

from shoptally.sources.json_lines import (
    BLANK,
    MALFORMED,
    NOT_OBJECT,
    parse_events,
    parse_lines,
    read_lines,
)
from tests.shops import make_df, write_lines


def parse(spark, lines) -> dict[str, tuple]:
    """Map each line to the parsed value of field ``a`` and its parse error, if any."""
    lines_df = make_df(spark, [(line,) for line in lines], "line_text string")
    return {
        row.line_text: (row.a, row.fault)
        for row in parse_lines(lines_df, ["a"]).collect()
    }


def test_values_are_parsed_as_strings(spark):
    expected = {
        '{"a":" x "}': " x ",
        '{"a":"\\u00e5\\"\\n\\ud842\\udfb7"}': 'å"\n\U00020bb7',
        '{"a":1}': "1",
        '{"a":123456789012345678901234567890}': "123456789012345678901234567890",
        '{"a":false}': "false",
        '{"a": { "b" : [ 1, "c" ] }}': '{"b":[1,"c"]}',
        '{"a":""}': "",
        '{"a":null}': None,
        "{}": None,
        '{"A":"other case"}': None,
        '{"b":{"a":"nested"}}': None,
        '{"a":"first","a":"last"}': "last",
        '{"a":"first","a":null}': None,
        '{"\\u0061":"escaped name"}': "escaped name",
        ' \t{"a":"padded"}\r': "padded",
        f'{{"b":"{"x" * 100_000}","a":"after a long value"}}': "after a long value",
    }
    assert parse(spark, expected) == {
        line: (value, None) for line, value in expected.items()
    }


def test_numeric_literals_are_preserved_exactly(spark):
    numbers = [
        "12345678901234567890.5",
        "12345678901234567891.5",
        "12345678.5",
        "1e400",
        "-1.50",
        "2E-3",
    ]
    expected = {f'{{"a":{number}}}': number for number in numbers} | {
        '{"a":1.10,"a":2.20}': "2.20",
        '{"b":"\\"1.0\\\\", "a" : 3.30 }': "3.30",
        '{"a":"price: 1.50, \\"2.50\\""}': 'price: 1.50, "2.50"',
        '{"a":{"b": [1.10, "2.20", "", 3]}}': '{"b":[1.10,"2.20","",3]}',
        json.dumps({"b": "\n" * 50_000, "a": 0.25}): "0.25",
    }
    assert parse(spark, expected) == {
        line: (value, None) for line, value in expected.items()
    }


def test_flags_lines_that_are_not_a_single_json_object(spark):
    lines_by_error = {
        BLANK: ["", " \t\r"],
        NOT_OBJECT: [
            "42",
            "null",
            "true",
            '"a"',
            '""',
            "[]",
            '[{"a":1}]',
            '[{"a":1},{"a":2}]',
        ],
        MALFORMED: [
            *(
                "plain text",
                '{"a":1',
                '{"a":1}}',
                '{"a":1}]',
                '{"a":1} x',
                '{"a":1}{"a":2}',
                '{"a":1},{"a":2}',
            ),
            *(
                "{'a':1}",
                "{a:1}",
                '{"a":1,}',
                '{"a":01}',
                '{"a":NaN}',
                '{"b":tru,"a":1}',
                '{"a":"\t"}',
                "1,2",
                ",",
            ),
            *(
                '{"a":1}],[',
                '{"a":1},{"_seal":"guess"}]',
                "\N{NO-BREAK SPACE}",
                '{"a":1} // note',
            ),
        ],
    }
    expected = {
        line: (None, error) for error, lines in lines_by_error.items() for line in lines
    }
    assert parse(spark, expected) == expected


def test_fuzzed_line_classification_matches_python_json_parser(spark):
    def classify_line(line: str) -> str | None:
        try:
            return None if isinstance(json.loads(line), dict) else NOT_OBJECT
        except ValueError:
            return MALFORMED if line.strip(" ") else BLANK

    rng = random.Random(1)
    lines = set()
    for _ in range(3000):
        line = rng.choice(
            [
                '{"a":"x","b":[1,{"c":null}],"d":-2.5}',
                '[{"a":1},2]',
                '{"a":{}}',
                '"a"',
                "12",
            ]
        )
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(["", *'{}[],:"\\ 0a'])
                + line[position + rng.randrange(3) :]
            )
        lines.add(line)
    assert {line: error for line, (_, error) in parse(spark, lines).items()} == {
        line: classify_line(line) for line in lines
    }


def test_reads_gzip_files_and_crlf_line_endings(spark, tmp_path):
    write_lines(tmp_path / "plain.jsonl", ['{"a":"1"}\r', '{"a":\r"2"}'])
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(b'{"a":"3"}'))
    events = parse_events(read_lines(spark, str(tmp_path)), ["a"]).collect()
    result = sorted((row.a, row.file_name.rpartition("/")[2]) for row in events)
    assert result == [
        ("1", "plain.jsonl"),
        ("2", "plain.jsonl"),
        ("3", "packed.jsonl.gz"),
    ]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "absent"))
