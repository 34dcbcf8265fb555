import json

import pytest

from offerlens.errors import DataQualityError
from offerlens.plans.cleaning import ingest_events
from offerlens.queries.cleaning import quarantine_raw_lines
from offerlens.schemas import RAW_EVENTS, RAW_OFFERS
from offerlens.sources.json_lines import read_jsonl
from offerlens.sources.tables import LINE_RECORD_SCHEMAS
from tests.strict_json import parse_line
from tests.support import to_multiset, run_sql

# All input lines in this module are synthetic, and most are intentionally corrupt.
VALUES = [
    *["null", "true", "0", "-7", "7.0", "7.5", "1e2", "9223372036854775808", "1" * 45],
    *[
        '""',
        '"7"',
        '"7.5"',
        '"true"',
        '"NaN"',
        '"[1]"',
        '"{}"',
        r'" é\"\n🎁"',
        '"12e45"',
    ],
    *["[]", '["a",null,3,"a"]', '["1.5"]', "[1.5]", "[true]", '[["a"]]', '[{"a":1}]'],
    *[
        "{}",
        '{"amount":1.5,"x":null,"y":[1,{"z":2}]}',
        '{"k":1,"other":"o","k":"last"}',
    ],
    *["NaN", "01", "+1", "'a'", "tru", r'"\q"', '"\t"', "[1,]", '{"k":}'],
]
LINE_STRUCTURE_CASES = [
    *[
        "",
        " \t\r",
        "{}",
        "\r {} \t",
        "null",
        "3",
        '"text"',
        "[]",
        "[{}]",
        "plain text",
        "\xa0",
    ],
    *[
        "{",
        "{},",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{}],"x":[{}',
        "{},{}]}",
        "{} // note",
    ],
    *[
        '{"unknown":{"k":1,"k":[2]}}',
        '{"unknown":[1,}',
        '{"TIME":"x","Reward":"x"}',
        '{"error":1}',
    ],
    *[
        '{"time":"x","time":5,"reward":"x","reward":5}',
        '{"time":5,"time":"x","id":"a","id":null}',
    ],
    *[
        '{"value":3,"value":{"k":1}}',
        '{"value":{"k":1},"value":3}',
        '{"channels":1,"channels":[]}',
    ],
]


def to_sorted_json(rows):
    return sorted(json.dumps(tuple(row), sort_keys=True) for row in rows)


@pytest.mark.parametrize("schema", [RAW_OFFERS, RAW_EVENTS], ids=["offers", "events"])
def test_read_jsonl_matches_reference_parser_for_all_value_and_field_types(
    spark, tmp_path, schema
):
    lines = [
        *LINE_STRUCTURE_CASES,
        *(f'{{"{name}": {value}}}' for name in schema.names for value in VALUES),
    ]
    valid_line = (
        '{"id": "a", "channels": ["w"], "time": 12, "value": {"offer id": "o"}}'
    )
    lines += [valid_line[:end] for end in range(len(valid_line) + 1)] + [valid_line]
    (tmp_path / "lines.json").write_bytes("\n".join(lines).encode())

    quarantine_path = str(tmp_path / "quarantine")
    records_df = read_jsonl(
        spark, str(tmp_path / "lines.json"), schema, quarantine=quarantine_path
    )
    parse_results = [(parse_line(line, schema), line) for line in lines]
    rejected = [
        pair for pair in parse_results if pair[0] in ("malformed", "wrong_type")
    ]
    assert to_multiset(
        spark.read.parquet(quarantine_path).select("reason", "line")
    ) == to_multiset(rejected)
    assert to_sorted_json(records_df.collect()) == to_sorted_json(
        v for v, _ in parse_results if isinstance(v, tuple)
    )
    assert records_df.schema == schema


def test_rejected_lines_are_counted_and_raise_in_strict_mode(spark, tmp_path, caplog):
    path = tmp_path / "events.json"
    path.write_text('{"time": 1}\n\n{"time": "noon"}\n{"time\n')
    assert read_jsonl(spark, str(path), RAW_EVENTS).count() == 1
    assert "Rejected 2 lines" in caplog.text
    with pytest.raises(DataQualityError, match="Rejected 2 lines"):
        read_jsonl(spark, str(path), RAW_EVENTS, strict=True)


def test_ingest_events_keeps_outliers_and_counts_distinct_payload_keys(spark, tmp_path):
    payloads = [
        '{"amount": 1, "amount": 6e2}',
        '{"offer id": 12, "amount": " 3 "}',
        "{}",
        "null",
    ]
    path = tmp_path / "events.json"
    path.write_text("\n".join(f'{{"value": {payload}}}' for payload in payloads))
    events_df = ingest_events(spark, str(path), strict=True)
    expected = [(None, 600.0, 1), ("12", 3.0, 2), (None, None, 0), (None, None, None)]
    assert to_multiset(
        events_df.select("offer_id", "amount", "payload_size")
    ) == to_multiset(expected)


def test_quarantine_contains_exactly_the_rejected_lines(spark, medium_dir):
    expected = [
        (table_name, line_id, reason, line)
        for table_name, schema in LINE_RECORD_SCHEMAS.items()
        for line_id, line in run_sql(f"FROM {table_name}", medium_dir)[1]
        if (reason := parse_line(line, schema)) in ("malformed", "wrong_type")
    ]
    assert to_multiset(quarantine_raw_lines(spark, medium_dir)) == to_multiset(expected)
