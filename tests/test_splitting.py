"""Tests for splitting single files across tasks without data loss. All inputs are synthetic."""

import csv
import gzip
import io
import json
from xml.sax.saxutils import escape

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, input_file_name

from tests.compare import assert_rows
from tests.tables import settings
from tests.test_sources import SPARK_ERRORS, write_file
from tunemart.plans.profiling.fields import profile_fields
from tunemart.sources import boundaries
from tunemart.sources.boundaries import CsvBoundaries, JsonBoundaries, XmlBoundaries
from tunemart.sources.deliveries import (
    read_artists,
    read_tracks,
    scan_tracks,
)
from tunemart.sources.positions import POSITION
from tunemart.sources.store import get_current_folder

SPECIAL_TOKENS = [
    *(
        '"',
        "\\",
        '\\"',
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"},{"id":"',
        "\n",
        "}\n{",
        '","',
        '""',
    ),
    *(
        "<row>",
        "</row>",
        "<row/>",
        "<!--",
        "-->",
        "<![CDATA[",
        "]]>",
        "<?",
        "?>",
        "è🔥",
        "#",
        "a",
    ),
]
TEXTS = [
    f"a{first}{second}z"
    for first, second in zip(SPECIAL_TOKENS, SPECIAL_TOKENS[5:] + SPECIAL_TOKENS)
]

text_strategy = st.lists(st.sampled_from(SPECIAL_TOKENS), max_size=5).map("".join)
scalar_strategy = text_strategy | st.none()
values = st.recursive(
    scalar_strategy,
    lambda x: st.lists(x) | st.dictionaries(text_strategy, x),
    max_leaves=6,
)
thorough_settings = hypothesis_settings(max_examples=150, deadline=None, database=None)


def with_split_size(spark, n_bytes):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)})


def to_csv(rows):
    csv.writer(buffer := io.StringIO()).writerows(rows)
    return buffer.getvalue()


def as_xml_row(text):
    cdata = text.replace("]]>", "]]]]><![CDATA[>")
    return (
        f'<row a="/>"><name>{escape(text)}</name><?skip <row> ?><rowid><row/><row>1</row></rowid>'
        f"<description><![CDATA[{cdata}]]></description></row >"
    )


def to_xml(rows):
    body = "".join(f"\n<!-- <row> ]]> -->{row}" for row in rows)
    return f'<?xml version="1.0"?>\n<rows>{body}</rows>\n'


def reference_split_records(rules, document, random):
    """Run the record-splitting protocol in plain Python, ending blocks at random separators."""
    first_segment, *segments = document.split(rules.separator)
    blocks = [first_segment]
    for segment in segments:
        blocks.append(
            ("" if random.random() < 0.6 else blocks.pop()) + rules.separator + segment
        )
    blocks = [block.encode() for block in blocks]
    summaries = json.loads(json.dumps(list(map(rules.summarize, blocks))))
    records, open_record_key = {}, (-1, 0)
    for block_index, (data, (state, has_boundary)) in enumerate(
        zip(blocks, list(rules.chain(summaries)))
    ):
        split_offsets, kinds = rules.cut(data, json.loads(json.dumps(state)))
        offsets = [0, *map(int, split_offsets), len(data)]
        for i, kind in enumerate(kinds):
            if kind != boundaries.SKIPPED:
                previous_kind, text = records.get(
                    key := (block_index, i) if i else open_record_key, (0, b"")
                )
                records[key] = (
                    max(kind, previous_kind),
                    text + data[slice(*offsets[2 * i :][:2])],
                )
        open_record_key = (
            (block_index, len(kinds) - 1) if has_boundary else open_record_key
        )
    decoded = ((kind, text.decode()) for kind, text in records.values())
    return [(kind, text) for kind, text in decoded if text.strip(rules.padding)]


@thorough_settings
@given(
    st.lists(st.dictionaries(text_strategy, values), max_size=5), values, st.randoms()
)
def test_splits_json_records_across_arbitrary_block_boundaries(
    extra_fields, note, random
):
    records = [{**fields, "id": "x"} for fields in extra_fields]
    wrapper = {"{": {"note": note}, "items": records, "more": [{"id": "no record"}]}
    indent = random.choice([None, 1])
    documents = {
        boundaries.LINE: "\n".join(map(json.dumps, records)),
        boundaries.ARRAY_ELEMENT: json.dumps(records, indent=indent),
        boundaries.WRAPPED_ELEMENT: json.dumps(wrapper, indent=indent),
    }
    for kind, document in documents.items():
        actual = reference_split_records(
            JsonBoundaries("detect", []), document + "\n", random
        )
        assert [(actual_kind, json.loads(text)) for actual_kind, text in actual] == [
            (kind, x) for x in records
        ]


@thorough_settings
@given(
    st.lists(st.dictionaries(text_strategy, values), min_size=1, max_size=4),
    st.randoms(),
)
def test_truncated_json_array_is_flagged_as_malformed(records, random):
    document = json.dumps(records)
    truncated = document[: random.randrange(1, len(document))]
    *valid_records, (last_kind, _) = reference_split_records(
        JsonBoundaries("detect", []), truncated, random
    )
    assert last_kind == boundaries.BROKEN
    assert [json.loads(text) for _, text in valid_records] == records[
        : len(valid_records)
    ]


@thorough_settings
@given(
    st.lists(st.lists(text_strategy, min_size=2, max_size=2), max_size=6), st.randoms()
)
def test_splits_csv_rows_across_arbitrary_block_boundaries(rows, random):
    actual = reference_split_records(
        CsvBoundaries(), "\n" + to_csv([["a", "b"], *rows]), random
    )
    assert actual[0] == (boundaries.HEADER, "a,b")
    parsed = [(kind, *csv.reader(io.StringIO(text))) for kind, text in actual[1:]]
    assert parsed == [(boundaries.ROW, row) for row in rows]


@thorough_settings
@given(
    st.lists(text_strategy.map(as_xml_row) | st.just("<row/>"), max_size=5),
    st.randoms(),
)
def test_splits_xml_rows_across_arbitrary_block_boundaries(rows, random):
    actual = reference_split_records(XmlBoundaries("row"), to_xml(rows), random)
    assert [text for _, text in actual] == rows


def test_single_line_json_wrapper_is_read_in_parallel(spark, tmp_path):
    wrapper = {
        "songs": [{"id": str(n), "title": "x" * 99} for n in range(200)],
        "source": "feed",
    }
    with with_split_size(spark, 2000):
        records = scan_tracks(
            spark, write_file(tmp_path, "a.json", json.dumps(wrapper))
        )
    assert records.select(input_file_name()).distinct().count() > 10
    assert [row.id for row in records.orderBy(POSITION).collect()] == list(
        map(str, range(200))
    )


@pytest.mark.parametrize(
    ("rules", "document"),
    [
        (CsvBoundaries(), 'a\n"open\n'),
        (XmlBoundaries("row"), "<rows><row><a>1</a>"),
        (XmlBoundaries("row"), "<rows><row><a>1</a></row>\n"),
        (XmlBoundaries("row"), "<rows></row><row></rows>"),
        (JsonBoundaries("detect", []), '{"id": "t1", "items": [{"id": "t2"}]}'),
    ],
)
def test_rejects_files_that_cannot_be_split_safely(rules, document):
    with pytest.raises(ValueError):
        list(rules.chain([rules.summarize(document.encode())]))


def test_split_error_includes_file_name(spark, tmp_path):
    with pytest.raises(SPARK_ERRORS, match="late.xml is cut off"):
        read_artists(spark, write_file(tmp_path, "late.xml", "<rows><row>"))


def test_single_record_file_is_not_detected_as_wrapper(spark, tmp_path):
    artists = [{"id": "a1"}, {"id": "a2"}]
    records = [
        {"id": "t1", "title": "Song", "artists": artists},
        {"artists": artists, "id": "t2"},
        {"id": "t3", "tags": ["x"]},
        {"title": "No id", "artists": artists},
        {"mood": "calm", "tags": []},
    ]
    for index, record in enumerate(records):
        folder = write_file(
            tmp_path, f"{index}.json", json.dumps(record, indent=index or None)
        )
    with with_split_size(spark, 64):
        tracks = read_tracks(spark, folder)
    assert_rows(
        tracks.select("ordinal", "id"),
        enumerate(record.get("id") for record in records),
    )
    profile = profile_fields(spark, f"{folder}/[0124].json").where("field = 'id'")
    assert_rows(profile, [("lines", "id", 1, 0, 0, 3, 0)])


def test_trailing_content_is_kept_as_malformed_record(spark, tmp_path):
    write_file(tmp_path, "a.json", '{"id": "a"}\n{"id": "b"}{"id": "c"}\nnull\n')
    records = scan_tracks(
        spark, write_file(tmp_path, "b.json", '[{"id": "d"}] {"id": "e"}')
    )
    malformed = ['{"id": "b"}{"id": "c"}', "null", ' {"id": "e"}']
    assert_rows(
        records.select(coalesce("malformed_record", "id")), zip(["a", "d", *malformed])
    )


def read_json_lines(spark, location):
    lines = spark.read.text(get_current_folder(spark, location)).collect()
    return sorted(
        (json.loads(line) for (line,) in lines), key=lambda record: record["ordinal"]
    )
