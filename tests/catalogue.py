"""A small test catalogue that is far dirtier than real feeds. All names, IDs and malformed values are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from filmstrata.sources import feeds

START = datetime(2026, 1, 28, 23, 0, tzinfo=UTC)

_MISSING = [None, "", "\\N"]
_TEXTS = [
    *[
        "Plain",
        "plain!",
        " Pla in ",
        '"Quoted"',
        '"Unbalanced',
        "back\\slash\\",
        "\\n",
        "NA",
        "null",
        "a\\Nb",
        "#1",
    ],
    *[
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "Café",
        "\U0001f3ac",
        "映画",
        "tab\there",
        "line\nfeed\r",
        "long " * 300,
    ],
]
_BAD_NUMBERS = ["19??", "1,204", "2004.0", "90 min", "99999999999", "1e3", " ", "١٢"]
_YEARS = ["2010", "2010", "2011", " 2012 ", "+2019", "02010", "-5"]
_TYPES = ["movie"] * 8 + ["tvEpisode", "tvEpisode", "Movie", "tv/odd=1 %"]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_GENRES = (
    ["Drama"] * 5
    + ["Comedy"] * 3
    + ["Crime", "DRAMA", " Drama", "", "\N{FULLWIDTH TILDE}", "\U0001f3ac"]
)
_PROFESSIONS = ["actor"] * 4 + ["writer", "director", "ACTOR", " actor", ""]
_CATEGORIES = [
    "actor",
    "actor",
    "actress",
    "self",
    "director",
    "writer",
    "Actor",
    " self",
]
_RATINGS = ["7.5", "7.50", "8.3", "8.3", " 6.1 ", "+9", "10.0", "1.0", "11.0", "0.5"]
_VOTES = ["5", "10", "100", "120", "500", "600", "599", "2147483647", "0", "-1"]
_TITLE_IDS = [f"tt{number:09d}" for number in range(100)] + [
    f"tt{number:010d}" for number in range(20)
]
_PERSON_IDS = [f"nm{number:09d}" for number in range(70)] + [
    f"nm{number:010d}" for number in range(10)
]


class _RandomDataGenerator(Random):
    def sometimes(
        self, values: Sequence, edge_cases: Sequence = _MISSING, share: float = 0.15
    ):
        return self.choice(edge_cases if self.random() < share else values)

    def number(self, values: Sequence[str]) -> str | None:
        return self.sometimes(values, [*_MISSING, *_MISSING, *_BAD_NUMBERS])

    def items(self, values: Sequence[str]) -> str | None:
        return self.sometimes([",".join(self.choices(values, k=self.randint(1, 4)))])

    def some_id(self, ids: Sequence[str], hot_key_share: float = 1 / 3) -> str:
        """Return a random ID, skewed towards the first one and occasionally an orphan key."""
        return self.sometimes(
            [*ids, ids[1].upper(), " " + ids[2], ids[3] + "9"], ids[:1], hot_key_share
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def title(self, tconst: str) -> tuple:
        names = [self.sometimes(_TEXTS[:3] * 4 + _TEXTS), self.sometimes(_TEXTS)]
        numeric_choices = [
            ["0", "0", "1", "2"],
            _YEARS,
            ["2011", "2020"],
            ["007", "90", "+40", "0"],
        ]
        return (
            tconst,
            self.sometimes(_TYPES),
            *names,
            *map(self.number, numeric_choices),
            self.items(_GENRES),
        )

    def rating(self, tconst: str) -> tuple:
        return (
            tconst,
            self.sometimes(_RATINGS, [*_MISSING, "7,5", "7.", ".5", "NaN"]),
            self.number(_VOTES),
        )

    def times(self) -> tuple[datetime, datetime]:
        """Return an event time and an arrival time. Many gaps are exactly 30 minutes, one hour or one day."""
        offset = timedelta(
            days=self.choice([0, 1, 3, 4, 63]), minutes=30 * self.randrange(4)
        )
        event_time = START + offset + timedelta(microseconds=self.choice([0, 0, 1]))
        return event_time, event_time + timedelta(
            seconds=self.choice([1, 1, 3600, 3601, 70 * 86400])
        )


def _generate_landing_lines() -> list[tuple]:
    header = "\t".join(feeds.TITLE_BASICS.columns)
    row = 'tt000000001\tmovie\t"Open\t\\N\t0\t2010\t\t 90\tDrama,,Crime'
    ratings = ["tconst\taverageRating\tnumVotes", "tt000000001\t7.5\t10"]
    files = {
        "a/title.basics.tsv": [
            header,
            row,
            row,
            "",
            header,
            "tt2\tshort",
            row + "\textra",
            "\t" * 8,
        ],
        "b c/title.basics.tsv": [
            f"\N{BOM}{header}\r",
            f"{row}\r",
            "\r",
            f"{header}\r",
            f"{row}\r\r",
        ],
        "d%20/title.basics.tsv": [
            "genres\ttconst\tTitleType\ttconst\t",
            "Drama\ttt3\tmovie\ttt4\t\U0001f3ac",
        ],
        "title.akas.tsv": ["\t".join(feeds.TITLE_AKAS.columns)],
        "a/name.basics.tsv": ["", "nm1"],
        "a/title.ratings.tsv": ratings,
        "a/my.title.ratings.tsv": ratings,
        "a/title.ratings.TSV": ratings,
        "a/title.ratings.tsv.tmp": ratings,
    }
    return [
        (path, 2 * index + 3, text)
        for path, lines in files.items()
        for index, text in enumerate(lines)
    ][::-1]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(7)
    small_numbers = ["1", "2", "02", "3", "4", "7", "10", "0"]

    def make_person(nconst: str) -> tuple:
        years = rng.number(["1950", "2011"]), rng.number(["1949", "2020"])
        titles = [rng.some_id(_TITLE_IDS) for _ in range(6)]
        return (
            nconst,
            rng.sometimes(_TEXTS),
            *years,
            rng.items(_PROFESSIONS),
            rng.items([*titles, ""]),
        )

    def make_credit(tconst: str, nconst: str | None) -> tuple:
        json_arrays = [
            '["Self"]',
            '["A","","A"]',
            ' [ "say \\"hi\\"" , "\\u00e9\\ud83c\\udfac" ] ',
        ]
        characters = rng.sometimes(
            [
                *json_arrays,
                "[]",
                '["cut',
                '["a",1]',
                "['a']",
                '["a"] x',
                '"a"',
                "[null]",
            ]
        )
        category = rng.sometimes(_CATEGORIES)
        job = rng.sometimes(_TEXTS, share=0.7)
        return tconst, rng.number(small_numbers), nconst, category, job, characters

    def make_aka(tconst: str) -> tuple:
        locale = rng.sometimes(["US", "US", "us", "NA", "DE"]), rng.sometimes(
            ["en", "de", "EN"], share=0.4
        )
        list_fields = rng.items(
            ["display", "original", " display", "tv", ""]
        ), rng.items(["short title", ""])
        return (
            tconst,
            rng.number(small_numbers),
            rng.sometimes(_TEXTS),
            *locale,
            *list_fields,
            rng.number(["0", "1"]),
        )

    def make_episode(tconst: str) -> tuple:
        parent = rng.sometimes([rng.some_id(_TITLE_IDS[:5])])
        return tconst, parent, rng.number(["1", "2", "10"]), rng.number(small_numbers)

    def make_title_change(change_id: int) -> tuple:
        tconst = rng.some_id(_TITLE_IDS[::3])
        op = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        row = (
            (tconst, *[None] * 8)
            if op == "delete"
            else (*rng.title(tconst)[:-1], rng.items([*_GENRES, *"ZYX"]))
        )
        return *row, change_id, op, *rng.times()

    def make_person_change(change_id: int) -> tuple:
        nconst = rng.some_id(_PERSON_IDS[::3])
        op = rng.choice(["upsert", "upsert", "delete", "DELETE"])
        return (
            *((nconst, *[None] * 5) if op == "delete" else make_person(nconst)),
            change_id,
            op,
            *rng.times(),
        )

    credit_pairs = [
        (rng.some_id(_TITLE_IDS[:100], 0.1), rng.sometimes([rng.some_id(_PERSON_IDS)]))
        for _ in range(700)
    ]
    sequel_pairs = [
        (tconst, nconst)
        for tconst in _TITLE_IDS[100:]
        for nconst in rng.sample(_PERSON_IDS[:6], 4)
    ]
    chain_pairs = [
        (f"tt9{step:08d}", f"nm9{step + offset:08d}")
        for step in range(4)
        for offset in (0, 1)
    ]
    tables = {
        "title_basics": [rng.title(tconst) for tconst in _TITLE_IDS],
        "title_ratings": [
            rng.rating(tconst) for tconst in [*_TITLE_IDS[:95], "tt999999999"]
        ],
        "name_basics": [make_person(nconst) for nconst in _PERSON_IDS],
        "title_principals": [
            make_credit(*pair)
            for pair in [
                *credit_pairs,
                *sequel_pairs,
                *chain_pairs,
                ("tt888888888", "tt888888888"),
            ]
        ],
        "title_akas": [make_aka(rng.some_id(_TITLE_IDS)) for _ in range(400)],
        "title_episode": [
            make_episode(tconst) for tconst in [*_TITLE_IDS[5:], "tt999999999"]
        ],
        "title_crew": [
            (tconst, rng.items(_PERSON_IDS[:4]), rng.items([*_PERSON_IDS, ""]))
            for tconst in _TITLE_IDS
        ],
        "rating_updates": [
            (*rng.rating(rng.some_id(_TITLE_IDS[::2])), n, *rng.times())
            for n in range(300)
        ],
        "title_updates": [make_title_change(change_id) for change_id in range(150)],
    }
    tables = {table: rng.with_copies(rows) for table, rows in tables.items()}
    name_updates = rng.with_copies(
        [make_person_change(change_id) for change_id in range(120)]
    )
    return tables | {
        "name_updates": name_updates,
        "landing_lines": _generate_landing_lines(),
    }


def write_extracts(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write a Parquet extract of every feed to ``folder``. Tables missing from ``tables`` are written empty."""
    arrow_types = {
        "string": pa.string(),
        "bigint": pa.int64(),
        "timestamp": pa.timestamp("us", "UTC"),
    }
    all_feeds = [
        *feeds.FILE_FEEDS,
        feeds.RATING_UPDATES,
        feeds.TITLE_UPDATES,
        feeds.NAME_UPDATES,
    ]
    columns = {
        feed.table: dict.fromkeys(feed.columns, "string") | dict(feed.envelope)
        for feed in all_feeds
    }
    columns["landing_lines"] = {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
    }
    for table, types in columns.items():
        records = [dict(zip(types, row, strict=True)) for row in tables.get(table, [])]
        schema = pa.schema(
            [(name, arrow_types[type_name]) for name, type_name in types.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table}.parquet"
        )
    return str(folder)


# A delivery small enough to derive the expected star schema tables by hand.
DELIVERY = {
    "title_basics": [
        (
            "tt1",
            "movie",
            '"Open quote',
            "One",
            "0",
            "2010",
            "\\N",
            "90",
            "Drama,Comedy",
        ),
        ("tt2", "short", "Two", "Two", "0", "\\N", "\\N", "7 min", "Drama"),
        ("tt3", "movie", "No genres", "Three", "0", "2011", "\\N", "\\N", "\\N"),
    ],
    "title_ratings": [("tt1", "7.5", "200"), ("tt9", "5.0", "5")],
    "name_basics": [
        ("nm1", "Ann", "1970", "\\N", "actor,writer", "tt1,tt9"),
        ("nm2", "Bo", "", "", "actor", "\\N"),
    ],
    "title_principals": [("tt1", "1", "nm1", "actor", "\\N", '["Self"]')],
    "title_akas": [("tt1", "1", "Eins", "DE", "de", "display", "\\N", "0")],
    "title_episode": [("tt2", "tt1", "1", "1")],
    "title_crew": [("tt1", "nm2", "nm1")],
}


def write_delivery(
    folder: Path, tables: Mapping[str, Sequence[tuple]] = DELIVERY
) -> str:
    """Write each table as its tab-separated feed file."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        feed = feeds.FEEDS_BY_TABLE[table]
        (folder / feed.file_name).write_text(
            "".join("\t".join(row) + "\n" for row in [feed.columns, *rows]), "utf-8"
        )
    return str(folder)
