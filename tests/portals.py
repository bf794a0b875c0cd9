"""Small portals to test on. All names, texts and figures are made up, and much is corrupted on purpose."""

import calendar
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from copydesk.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
CATEGORY = "ARTICLE_CATEGORY"

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def make_date_range(first, count):
    return [day(first) + timedelta(offset) for offset in range(count)]


def version(article, updated_at, **columns):
    """A row of the change history that is visible and plain unless `columns` say otherwise."""
    row = {
        "id": article,
        "updated_at": updated_at and parse_timestamp(updated_at),
        "visibility_aspects": 0,
        "author_id": 1,
        "author_name": "Ann",
        "title": f"Story {article}",
        "source": "cr",
        "content": "x" * 10,
        "is_gframe": 0,
        "rating": None,
        "prominence": 1,
        "loaded_at": parse_timestamp("2024-01-01"),
    }
    return tuple((row | columns).values())


def shown(article, on_day, loaded_at="2024-01-01"):
    return article, on_day and day(on_day), parse_timestamp(loaded_at)


def build_calendar_tables():
    days = make_date_range("2023-12-01", 500)
    mondays = [
        each for each in make_date_range("2023-11-27", 504) if each.weekday() == 0
    ]
    firsts = [each for each in days if each.day == 1]
    return {
        "dim_day": [(each, int(f"{each:%G%V}"), int(f"{each:%Y%m}")) for each in days],
        "dim_week": [
            (int(f"{each:%G%V}"), each, each + timedelta(6)) for each in mondays
        ],
        "dim_month": [
            (
                int(f"{each:%Y%m}"),
                each,
                each.replace(day=calendar.monthrange(each.year, each.month)[1]),
            )
            for each in firsts
        ],
    }


def add_source_file(folder, name, rows):
    """Let one more Parquet file of a source table arrive."""
    schema = pa.schema(
        (column, ARROW_TYPES[kind])
        for column, kind in map(str.split, SCHEMAS[name].split(","))
    )
    table_folder = Path(folder) / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    # A running stream ignores the file until it is whole and loses its leading underscore.
    pq.write_table(table, table_folder / "_arriving")
    (table_folder / "_arriving").rename(
        table_folder / f"part-{len(list(table_folder.iterdir()))}.parquet"
    )


def write_portal(folder, tables):
    """Write all source tables: the given ones, a calendar unless one is given, and the others empty."""
    for name, rows in (
        dict.fromkeys(SCHEMAS, ()) | build_calendar_tables() | tables
    ).items():
        add_source_file(folder, name, rows)
    return str(folder)


def build_worked_example_tables():
    """Nine articles in January 2024 whose results were worked out by hand."""
    texts = {
        1: (10, "Ann", "Alpha"),
        2: (20, "Bob", "Beta"),
        3: (20, "Bob", "Beta"),
        4: (30, "Cy", "x" * 121),
        5: (40, "Di", "x" * 120),
        6: (50, "Ed", "Early"),
        7: (60, "Flo", "Untyped"),
        8: (70, "Gus", "Late"),
        9: (20, "Bob", "Beta"),
    }

    def edit(article, updated_at, **columns):
        byline = dict(zip(("author_id", "author_name", "title"), texts[article]))
        return version(article, updated_at, **(byline | columns))

    def body(length):
        return f"<p>{'x' * length}</p>"

    shown_on = {
        1: ["01-05", "01-20"],
        2: ["01-10", "01-15"],
        3: ["01-10"],
        4: ["01-31", "02-01"],
        5: ["01-01"],
        6: ["01-12"],
        7: ["01-12"],
        8: ["02-01"],
        9: ["01-10"],
    }
    return {
        "articles": [
            (article, name, title) for article, (_, name, title) in texts.items()
        ],
        "article_visibility": [
            shown(article, f"2024-{each}")
            for article, days in shown_on.items()
            for each in days
        ],
        "article_versions": [
            edit(1, "2023-12-01", source="PC", is_gframe=1),
            edit(
                1,
                "2024-01-20 23:59:59",
                source="PC",
                content=body(3000),
                rating=4.5,
                prominence=5,
            ),
            edit(1, "2024-01-21", source="PC", is_gframe=1),
            edit(2, "2023-11-30", content=body(15000), prominence=4),
            edit(
                2,
                "2024-01-14",
                visibility_aspects=1,
                is_gframe=1,
                rating=1.0,
                prominence=5,
            ),
            edit(
                3,
                "2024-01-09",
                source=None,
                content="x" * 15001,
                is_gframe=1,
                rating=0.0,
                prominence=6,
            ),
            edit(
                4,
                "2024-01-30",
                source="pc",
                content=body(2999),
                is_gframe=None,
                prominence=None,
            ),
            edit(5, "2024-01-01", content=None, rating=3.0, prominence=5),
            edit(6, "2024-01-13"),
            edit(7, "2024-01-02"),
            edit(8, "2024-01-02"),
            edit(9, "2024-01-08", title="Draft"),
            edit(9, "2024-02-03"),
        ],
        "article_types": [
            (1, 1),
            (2, 0),
            (3, 0),
            (4, 1),
            (5, None),
            (6, 1),
            (8, 0),
            (9, 0),
        ],
        "authors": [(10, 2), (20, 0), (30, None)],
        "title_entities": [(1, CATEGORY), (1, CATEGORY), (3, "PERSON")],
        "tag_entities": [(2, CATEGORY), (4, "LOCATION")],
    }


def generate_messy_tables(seed):
    """A portal drawn from so few values that ties, repeats, nulls and collisions are the rule.

    Its dates touch both ends of the default span, the year end, changes of the clocks and the limits of their
    types, and its calendar has holes.
    """
    dice = random.Random(seed)
    pick = dice.choice
    ids = [-5, 0, *range(2**40, 2**40 + 58)]
    days = (
        make_date_range("2024-10-30", 8)
        + make_date_range("2024-11-28", 12)
        + make_date_range("2024-12-27", 12)
    )
    days += make_date_range("2025-01-29", 9) + make_date_range("2025-02-26", 5)
    false_days = [None, date.min, day("1970-01-01"), date.max]
    times = [time.min, time(1, 30), time(12), time.max]
    far_moments = [
        datetime.min,
        parse_timestamp("2024-03-10 01:30"),
        parse_timestamp("2024-03-10 02:30"),
        parse_timestamp("9999-12-31"),
    ]
    names = [None, "", " ", "a", "ab", "Ann", "ANN", "Ann\t", "Éa", "éa"]
    titles = [
        None,
        "",
        "  ",
        "c",
        "bc",
        "Big  news",
        "big news",
        "😀" * 120,
        "x" * 121,
        "～",
        "y" * 100,
    ]
    bodies = [
        None,
        "",
        "1<2 and 3>2",
        "é" * 2999,
        "😀" * 3000,
        "<p>" + "x" * 15000,
        "x" * 14999 + " <b\n>  ",
    ]
    bodies += ["x" * 15001, "x" * 2998 + "<i", "<" + "x" * 3000 + ">", "x" * 1500]
    entity_types = [
        None,
        CATEGORY,
        f"{CATEGORY} ",
        CATEGORY.lower(),
        "artıcle_category",
        "PERSON",
        "EVENT",
    ]
    day_texts = [
        None,
        "",
        "2025-3-1",
        " 2025-03-01",
        "2025-02-30",
        "2099-12-31",
        "2025-03-09T23:00+02:00",
    ]
    counts = [None, -1, 0, 0, 1, 3, 3, 8, 20, 50, 900]

    def some_id(*odd):
        return ids[2] if dice.random() < 0.3 else pick([*ids, *odd])

    def arrival():
        return datetime.combine(pick(days), pick(times))

    def edits():
        row = {
            "id": some_id(),
            "updated_at": pick([None, pick(far_moments), *[arrival()] * 8]),
            "visibility_aspects": pick([0, 0, 0, 0, 1, None]),
            "author_id": pick([None, *range(8)]),
            "author_name": pick(names),
            "title": pick(titles),
            "source": pick([None, "", "PC", "cr", "CR"]),
            "content": pick(bodies),
            "is_gframe": pick([None, 0, 0, 1]),
            "rating": pick([None, None, 0.0, -0.0, 4.5]),
            "prominence": pick([None, 1, 5, 5, 6]),
            "loaded_at": arrival(),
        }
        if dice.random() < 0.5:
            row |= {
                "author_id": dice.randrange(100, 160),
                "author_name": f"Pen name {dice.randrange(150)}",
            }
        echoes = [
            {},
            {"loaded_at": arrival()},
            {"title": pick(titles), "visibility_aspects": pick([0, 1])},
            {"content": pick(bodies), "source": "PC"},
            {
                "updated_at": row["updated_at"]
                and row["updated_at"] + timedelta(microseconds=1)
            },
        ]
        return [
            tuple((row | change).values())
            for change in [{}, *dice.sample(echoes, pick([0, 1, 2]))]
        ]

    def repeated(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + dice.sample(rows, count // 10)

    whole = build_calendar_tables()
    return {
        "articles": [
            (article, pick(names), pick(titles)) for article in [*ids[:-6], 7, 8]
        ],
        "article_versions": [row for _ in range(220) for row in edits()],
        "article_visibility": repeated(
            900, lambda: (some_id(None, 7, 9), pick(days + false_days), arrival())
        ),
        "visibility_delivery": repeated(
            120,
            lambda: (
                some_id(None, None, None),
                pick([pick(day_texts), str(pick(days))]),
                arrival(),
            ),
        ),
        "article_types": repeated(
            130, lambda: (pick([None, *ids]), pick([None, 0, 0, 1, 1, 2]))
        ),
        "authors": [
            (author, pick([None, 0, 0, 1, -1]))
            for author in [*range(6), *range(100, 130)]
        ],
        "title_entities": repeated(
            110, lambda: (pick([None, *ids]), pick(entity_types))
        ),
        "tag_entities": repeated(110, lambda: (pick([None, *ids]), pick(entity_types))),
        "article_engagement": repeated(
            1200,
            lambda: (
                some_id(None),
                pick([None, *days]),
                pick(counts),
                pick(counts),
                pick(counts),
            ),
        ),
        "dim_day": [row for row in whole["dim_day"] if row[0] != day("2024-12-31")],
        "dim_week": [row for row in whole["dim_week"] if row[0] != 202449],
        "dim_month": whole["dim_month"],
    }
