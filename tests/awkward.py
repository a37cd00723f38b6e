"""Generate a small catalog of edge-case values. All data, including corrupt text, is synthetic."""

import json
import math
from datetime import date, datetime
from pathlib import Path
from random import Random

from tests.tables import make_records, write_catalog

NULL_LIKE_VALUES = [None, "", " ", " \t", "nan", " N/A\xa0", "NULL", "None", "na"]
NAMES = [
    *(
        "Tava Morel",
        "tava morel　",
        "D'Arco",
        "Rulke",
        "Жора & <Sons>",
        "MC 7",
        "!!!",
        "x",
    ),
    *(
        "Uno Due Tre Quattro",
        "\U0001d4d0nna Maria Lunghissimo Cognome",
        "Èlia, detto Lia",
    ),
]
ARTIST_MENTIONS = [
    "tava",
    "RUL",
    "Rulke",
    "rulkestein",
    "DArco",
    "жора",
    "a",
    "nan",
    "Zed",
    "zed ",
    "ed",
]
NUMBERS = [
    *(
        "0",
        "7",
        "7.9",
        "-7.9",
        "3,5",
        "1.234,5",
        "1,234.5",
        "1,2,3",
        ".5",
        "5.",
        "+2",
        "1.9e+05",
    ),
    *(
        "0,9",
        "1e30",
        "1e999",
        "3:41",
        "7d",
        "0x1F",
        "Infinity",
        "1_000",
        "\xa012\n",
        "٣",
        ".",
    ),
]
DATES = [
    *(
        "2001-02-03",
        "2001-2-3",
        "2001/2/3",
        "03/02/2001",
        "3-2-2001",
        "2001-02/03",
        "2020",
        "2020-7",
    ),
    *(
        "2020/13",
        "1990-00-00",
        "1990-05-00",
        "2001-02-30",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
    ),
    *(" 1985-06-07", "1985-06-07\n", "2001-02-03T10:00:00", "circa 1999", "2031-01-01"),
]
LYRICS = [
    *(
        "sole mare vento\r\nsole mare luna",
        "Sole, MARE e vento!\n\n  \nla luna",
        "short",
        "[Intro]",
    ),
    *(
        'soldi "strada" notte\\ \rsoldi strada',
        " soldi strada notte fumo\xa0",
        "♪ 🔥 ♪ 🔥 ♪ 🔥",
    ),
    *(
        "perché città perché x_x 42",
        "perché città x_x 42 la la",
        "la la la la la la",
        '#a,b\n""',
    ),
]
DESCRIPTIONS = [
    *(
        "Rapper ITALIANO (1999-2004)",
        "è Un Gruppo Musicale italo-tunisino (2010-)",
        "italianone",
    ),
    *(
        "cantante italo-francese (2001–)",
        "produttore argentino e tunisino",
        "_italiana un gruppo musicale2",
    ),
]
PLACES = ["Roma", " ROMA ", "Casteddu", "Forlì", "Forli", "Nowhere", "Unknown", "Isola"]
COORDINATES = [
    *(
        ("41.9", "12.5"),
        ("41.95", " 12.55\t"),
        ("-17.0", "179.99"),
        ("-17.0", "-179.99"),
    ),
    *(
        ("89.99", "10"),
        ("90", "-180"),
        ("41,9", "12.5"),
        ("91", "12.5"),
        ("-0.001", "-0.001"),
    ),
    *(
        ("n.d.", None),
        (None, None),
        ("nan", "None"),
        ("4.19e1", "12.5"),
        (None, "12.5"),
    ),
]
DATE_KEYS = [
    -1,
    20180115,
    20180702,
    20180000,
    20200700,
    20200230,
    20201207,
    20210705,
    20211301,
    20230000,
]


def write_edge_case_catalog(folder: Path, seed: int = 0) -> str:
    """Write every raw, lookup and warehouse table."""
    rng = Random(seed)
    tables = {
        "raw_tracks": _generate_tracks(rng),
        "raw_artists": _generate_artists(rng),
        **_generate_lookup_tables(rng),
        **_generate_warehouse_tables(rng),
    }
    return write_catalog(folder, tables)


def _sample_rows(
    rng: Random, key: str, key_values: list, **value_pools: list
) -> list[dict]:
    return [
        {
            key: value,
            **{column: rng.choice(pool) for column, pool in value_pools.items()},
        }
        for value in key_values
    ]


def _sample_ordinals(rng: Random, n: int) -> list[int]:
    return rng.sample([*range(-3, n - 5), 2**40, 2**62], n)


def _generate_tracks(rng: Random) -> list[dict]:
    credits = [
        rng.choices(ARTIST_MENTIONS + NAMES, k=rng.randint(1, 4)) for _ in range(30)
    ]
    audio_values = [
        None,
        math.nan,
        math.inf,
        *(round(rng.gauss(0, 3), 1) for _ in range(30)),
    ]
    return _sample_rows(
        rng,
        "ordinal",
        _sample_ordinals(rng, 240),
        exported_at=[
            None,
            datetime(2025, 10, 1, 23, 59, 59, 999999),
            datetime(2025, 10, 2),
        ],
        id=[
            *NULL_LIKE_VALUES,
            "t1",
            " T1",
            "T2",
            "i" * 51,
            *(f"T{number}" for number in range(30)),
        ],
        id_artist=[None, "", "A1", "A1", "A1", "a1", "A1 ", "A2", "A3", "A9"],
        title=[None, " ", "nan", "Song", "SONG\n", "🔥" * 255, "è" * 256, 'a,"b"\\'],
        primary_artist=NULL_LIKE_VALUES + NAMES,
        featured_artists=[
            *NULL_LIKE_VALUES,
            "[]",
            " , ,",
            *map(str, credits),
            *map(",".join, credits),
        ],
        language=[None, "", "it", "IT", "en "],
        id_album=[*NULL_LIKE_VALUES, "-1", "B1", "B1 ", "b1", "B2"],
        album=[*NULL_LIKE_VALUES, "First", " Second "],
        album_name=[*NULL_LIKE_VALUES, "First", "Third"],
        album_type=[None, "nan", "single", "album"],
        album_release_date=[None, "nan", *DATES],
        year=[None, None, -5, 0, 1899, 1900, 2020, 2021, 2021, 10000],
        month=[None, None, -1, 0, 1, 2, 7, 12, 13],
        day=[None, None, -1, 0, 1, 29, 30, 32, 101],
        **dict.fromkeys(
            ("disc_number", "track_number", "duration_ms", "swear_it", "swear_en"),
            NULL_LIKE_VALUES + NUMBERS,
        ),
        explicit=[None, 0, 1, 2],
        popularity=[None, math.nan, -math.inf, 0.0, 12.5, 50.0, 99.0],
        streams_1month=[None, 0, 100, 200, 300, 2_000_000_000],
        **dict.fromkeys(("bpm", "rolloff", "flux", "pitch", "loudness"), audio_values),
        rms=[None, 0.1],
        flatness=[None, math.nan],
        spectral_complexity=[*[1.0] * 60, -0.0, 0.0, 1e6],
        lyrics=NULL_LIKE_VALUES + LYRICS * 2,
    )


def _generate_artists(rng: Random) -> list[dict]:
    artists = _sample_rows(
        rng,
        "ordinal",
        _sample_ordinals(rng, 120),
        id_author=[
            *NULL_LIKE_VALUES,
            "A1",
            " A1",
            "a1",
            *(f"A{number}" for number in range(25)),
        ],
        name=NULL_LIKE_VALUES + NAMES * 2,
        gender=[None, "nan", "M", " f", "X", "Male"],
        **dict.fromkeys(
            ("birth_date", "active_start", "active_end"),
            [None] * 15 + NULL_LIKE_VALUES + DATES,
        ),
        birth_place=NULL_LIKE_VALUES + PLACES * 2,
        nationality=[None, None, "None", "ITALIANA", "Francia"],
        description=[None, "none", *DESCRIPTIONS],
        **dict.fromkeys(
            ("city", "province", "region", "country"),
            [*NULL_LIKE_VALUES, "Roma", "roma\t"],
        ),
        point=COORDINATES,
    )
    return [
        {**row, "latitude": row["point"][0], "longitude": row["point"][1]}
        for row in artists
    ]


def _generate_lookup_tables(rng: Random) -> dict[str, list[dict]]:
    qids = [f"Q{number}" for number in range(24)]
    long_title = "Quattro, tre, due, uno: una lunga storia in sette parti"
    pages = _sample_rows(
        rng,
        "page_id",
        list(range(60)),
        lang=["it", "en", "de", "IT"],
        title=[
            long_title,
            "Morel (tava)",
            "Rulke (film)",
            "rulke rulke",
            "Arco, D.",
            *NAMES[:7],
        ],
        summary=[None, " ", *DESCRIPTIONS],
        qid=[None, "Q404", *qids],
    )
    entities = [
        {"qid": qid, "entity_json": _generate_entity_json(rng, qids)} for qid in qids
    ]
    for entity, malformed_template in zip(
        entities,
        ("{} trailing", "[{}]", "{}{{}}", "{}, {{}}", "{:.40}", "", "null"),
        strict=False,
    ):
        entity["entity_json"] = malformed_template.format(entity["entity_json"])
    gazetteer = _sample_rows(
        rng,
        "place_id",
        list(range(80)),
        name=PLACES[:4] + ["Cagliari", "Isola"],
        search_rank=[1, 1, 2, 3],
        latitude=[41.9, 41.96, 42.1, -17.01, 89.95],
        longitude=[12.5, 12.58, -179.95, -170.0],
        country_code=[None, "it", "fr", "fr", "fr", "IT"],
        country=[None, "Italia", " ITALIA", "Francia"],
        **dict.fromkeys(
            ("state", "region", "county", "province", "state_district"),
            [None, None, "Nord", " Sardigna "],
        ),
        **dict.fromkeys(("city", "town", "village"), [None, None, "Borgo"]),
    )
    rules = make_records(
        "kind subject replacement field_names",
        ("drop_row", "3", None, None),
        ("drop_row", "-2", None, None),
        ("drop_row", "07", None, None),
        ("drop_row", "seven", None, None),
        ("stop_word", "la", None, None),
        ("stop_word", "mare", None, None),
        ("page_title", "x", "Rulke (film)", None),
        ("page_title", "mc 7", None, None),
        ("page_title", "none", "morel", None),
        ("blank_fields", "rulke", None, ["description", "country", "gender", None]),
        ("blank_fields", "mc 7", None, None),
        ("city_alias", "casteddu", "Cagliari", None),
        ("city_alias", "isola", None, None),
        ("province_alias", "sardigna", "Cagliari", None),
        ("region_alias", "sardigna", "Sardegna", None),
    )
    return {
        "kb_pages": pages + pages[:9],
        "kb_entities": [*entities, *entities[4:9], {"qid": "Q99"}],
        "gazetteer": gazetteer,
        "curation_rules": rules,
    }


def _generate_entity_json(rng: Random, qids: list[str]) -> str:
    def sample_claims(values: list) -> list[dict]:
        sampled = rng.choices(values, k=rng.randint(0, 2))
        return [
            {"mainsnak": {"datavalue": {"value": value}} if value else {}}
            for value in sampled
        ]

    time_values = [
        {"time": f"+{day}T00:00:00Z"}
        for day in ("1990-05-17", "1990-00-00", "2001-02-00")
    ]
    entity_refs = [{"id": qid} for qid in [*qids, "Q404"]]
    labels = {
        lang: {"value": rng.choice(PLACES + ["Italia", " "])}
        for lang in rng.sample(["it", "en", "fr"], 2)
    }
    return json.dumps(
        {
            "labels": rng.choice([labels, labels, labels, []]),
            "claims": {
                **{
                    prop: sample_claims([None, "text", *time_values])
                    for prop in ("P569", "P2031", "P2032", "P571")
                },
                **{
                    prop: sample_claims([None, *entity_refs])
                    for prop in ("P19", "P27", "P740", "P495")
                },
            },
        }
    )


def _generate_warehouse_tables(rng: Random) -> dict[str, list[dict]]:
    geo_values = [None, "", "Unknown", "Nord", "nord", "Sud"]
    songs = _sample_rows(
        rng,
        "song_id",
        list(range(1, 91)),
        date_id=DATE_KEYS,
        album_id=[1, 1, 1, 2, 3, 404],
        category_id=[*range(1, 9), 404],
        lyrics_id=[None, -1, 1],
        track_id=["T1", " t1", "T2", "T5", "NA", "", "i" * 51, "Old"],
        title=["Song", "\xa0", "null", "🔥" * 255, "è" * 256, 'It\'s "a",\nb\\'],
        duration=[0, 180_000],
        track_number=[None, 1],
        stream_1month=[0, 0, 100, 200, 300, 2_000_000_000],
        explicit=[None, "yes", "no", "YES"],
    )
    bridge_rows = _sample_rows(
        rng,
        "song_id",
        [*rng.choices(range(1, 96), k=170), *[7] * 50],
        artist_id=[*[1] * 15, *range(1, 45), 404],
        artist_role=[*["Primary", "Featured"] * 6, "primary", "Primary ", " "],
    )
    artists = _sample_rows(
        rng,
        "artist_id",
        list(range(1, 48)),
        **dict.fromkeys(("current_geo_id", "birth_geo_id"), [None, 404, *range(1, 15)]),
        id_author=["A1", "A1", "A2", "A3", "A4", " ", "a" * 51],
        name=NAMES[:6],
        gender=[None, "Male", "Female"],
        is_group=[None, "yes", "no"],
        **dict.fromkeys(
            ("birth_date", "active_start"),
            [
                None,
                date(1, 1, 1),
                date(1990, 1, 1),
                date(1995, 12, 31),
                date(2031, 1, 1),
                date(2040, 1, 1),
            ],
        ),
    )
    return {
        "song_fact": songs,
        "song_artist": bridge_rows + bridge_rows[:20],
        "dim_artist": artists,
        "dim_album": _sample_rows(
            rng,
            "album_id",
            [1, 2, 3, 4],
            id_album=["-1", " "],
            album_name=[None, "n" * 256],
        ),
        "dim_geography": _sample_rows(
            rng,
            "artist_geo_id",
            list(range(1, 15)),
            **dict.fromkeys(("city", "province", "region", "country"), geo_values),
        ),
        "dim_category": _sample_rows(
            rng,
            "category_id",
            list(range(1, 9)),
            melody_cat=[None, "", "Calm", "Loud"],
            lyrics_cat=[None, "Love", "City"],
        ),
    }
