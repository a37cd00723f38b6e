"""Tests for non-UTF-8 encodings, duplicate keys and multiline JSON. All input files are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.test_splitting import (
    TEXTS,
    reference_split_records,
    with_split_size,
    text_strategy,
    thorough_settings,
    values,
)
from tunemart.plans.profiling.fields import profile_fields
from tunemart.schemas import columns_of_type
from tunemart.sources.boundaries import JsonBoundaries, XmlBoundaries
from tunemart.sources.json_files import MALFORMED, read_json_records
from tunemart.sources.positions import POSITION, assign_file_positions
from tunemart.sources.undeclared import UNDECLARED

NAMES_SCHEMA = columns_of_type("string", "name")


def write_input_file(directory, data):
    (directory / "delivery").write_bytes(data)
    return str(directory)


def make_xml(names, declared_encoding):
    rows = "".join(
        f"<!-- è <row> --><row><name>{name}</name></row>\n" for name in names
    )
    return f"<?xml version='1.0' encoding='{declared_encoding}'?>\n<rows>{rows}</rows>"


@pytest.mark.parametrize(
    "declared", ["UTF-8", "us-ascii", "UTF-16", "Shift_JIS", "hex", "unknown"]
)
def test_utf8_and_unsupported_declarations_fall_back_to_utf8_validation(declared):
    assert (
        XmlBoundaries("row").summarize(make_xml(["a"], declared).encode())["encoding"]
        is None
    )


@pytest.mark.parametrize(
    "encoding", ["utf-16", "utf-16-le", "utf-16-be", "utf-32", "cp037"]
)
def test_rejects_xml_in_ascii_incompatible_encoding(encoding):
    boundaries = XmlBoundaries("row")
    with pytest.raises(ValueError, match="is not XML in UTF-8"):
        list(
            boundaries.chain(
                [boundaries.summarize(make_xml(["a"], encoding).encode(encoding))]
            )
        )


@pytest.mark.parametrize("layout", ["detect", "lines"])
def test_non_utf8_json_record_is_malformed(spark, tmp_path, layout):
    line = '{"name": "Forlì"}\n'
    input_dir = write_input_file(tmp_path, line.encode() + line.encode("latin-1"))
    valid_row, malformed_row = (
        read_json_records(spark, input_dir, NAMES_SCHEMA, layout)
        .orderBy(POSITION)
        .collect()
    )
    assert (valid_row["name"], valid_row[MALFORMED]) == ("Forlì", None)
    assert malformed_row[MALFORMED] == '{"name": "Forl\ufffd"}'


def test_duplicate_json_keys_keep_last_value(spark, tmp_path):
    lines = [
        '{"name":"a","x":1,"X":2,"x":"3","name":"b"}',
        '{"name":"c","x":{"y":1,"y":2}}',
    ]
    input_dir = write_input_file(tmp_path, "\n".join(lines).encode())
    records_df = read_json_records(
        spark, input_dir, NAMES_SCHEMA, keep_undeclared=True
    ).orderBy(POSITION)
    actual = records_df.selectExpr("name", f"to_json({UNDECLARED})").collect()
    assert [tuple(row) for row in actual] == [
        ("b", '{"X":2,"x":"3"}'),
        ("c", '{"x":{"y":2}}'),
    ]
    counts_df = profile_fields(spark, input_dir).where("field = 'x'")
    assert_rows(
        counts_df.select("n_absent", "n_number", "n_text", "n_other"), [(0, 0, 1, 1)]
    )


@thorough_settings
@given(
    st.lists(
        st.dictionaries(text_strategy, values, min_size=1), min_size=2, max_size=4
    ),
    st.randoms(),
)
def test_finds_multiline_records_across_arbitrary_block_boundaries(records, rng):
    serialized = [
        json.dumps(record, indent=1, ensure_ascii=False) for record in records
    ]
    actual = reference_split_records(
        JsonBoundaries("detect", []), "\n".join(serialized), rng
    )
    assert [json.loads(text) for _, text in actual] == records


@pytest.mark.parametrize("split_bytes", [2**20, 200])
def test_multiline_records_preserve_order_and_truncated_record_is_malformed(
    spark, tmp_path, split_bytes
):
    names = TEXTS[:14]
    serialized = [
        f'{{\n "by": [\n  {{"name": "x"}}\n ],\n "name": {json.dumps(n)}\n}}'
        for n in names
    ]
    input_dir = write_input_file(tmp_path, "\n".join(serialized)[:-1].encode())
    with with_split_size(spark, split_bytes):
        records_df = assign_file_positions(
            read_json_records(spark, input_dir, NAMES_SCHEMA)
        )
    valid_df = records_df.where(f"{MALFORMED} IS NULL").select("position", "name")
    assert_rows(valid_df, enumerate(names[:-1], start=1))
    assert_rows(
        records_df.select("position", MALFORMED).dropna(), [(14, serialized[-1][:-1])]
    )
