"""Generate a small catalogue of edge cases, sampling from small value pools to force collisions.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
from datetime import date
from random import Random

from reelsync.model import PLACEHOLDER_NAME, TABLES
from tests.support import at, uuid_of

_WORDS = (
    "The the of and Running runs dogs pilot's pilot’s islands island iland quiet Sci-Fi 1,000 8.6 "
    "книги Книга и фильмы ещё еще тёмный наs café cafe\N{COMBINING ACUTE ACCENT} "
    "🎬 灯台の夜 a_b relational skies 𝐚𝐛"
).split()
_TITLES = [
    "",
    " ",
    "Twin",
    " twin\t",
    "TWIN\n",
    "100%_x",
    "Ｎｏ",
    "🎬",
    "Étude",
    "Яр",
    "zed",
]
_NAMES = [
    "Ann Lee",
    "ann  lee ",
    "ANN\tLEE",
    "Anne Lee",
    "Anne Leo",
    "Lee Ann",
    "Ann Ann",
    "",
    "x",
]
_NAMES += [
    "Иван Петров",
    "Иван Петрова",
    "Bo 🎬",
    "Bo 🎭",
    "name unknown",
    'O\'Neil "Q"',
]
_GENRE_NAMES = ["Drama", "drama", "Drama ", "Drama", "Сказка", ""]
_ROLES = (
    ["actor"] * 6
    + ["director"] * 4
    + ["writer"] * 2
    + [None, None, "", "Actor", "producer"]
)
_RATINGS = [None, float("nan"), 0.0, 0.0, 5.5, 5.5, 7.25, 8.6, 10.0]
_TIMESTAMPS = [None, at(-900), at(-600), at(-600), at(-600, 1), at(-300)]
_FIRST_ID = {spec.name: 0xA000 * (i + 1) for i, spec in enumerate(TABLES)}
_STORED_ROW_COUNTS = {
    "genre": 6,
    "person": 30,
    "film_work": 60,
    "genre_film_work": 90,
    "person_film_work": 330,
}


class _DataGenerator(Random):
    def id(self, table):
        """Return an id that usually exists in ``table``, skewed towards the first row."""
        offset = (
            0
            if self.random() < 0.15
            else self.randrange(_STORED_ROW_COUNTS[table] * 5 // 4)
        )
        return uuid_of(_FIRST_ID[table] + offset)

    def text(self, max_words=9):
        return " ".join(self.choices(_WORDS, k=self.randint(1, max_words)))

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def values(self, table):
        return {
            "genre": {
                "name": self.choice(_GENRE_NAMES),
                "description": self.maybe(self.text()),
            },
            "person": {"full_name": self.choice([self.choice(_NAMES), self.text(2)])},
            "film_work": {
                "title": self.choice([self.choice(_TITLES), self.text(3)]),
                "description": self.choice(
                    [None, " \n", 'N/A "q"\\', self.text(), self.text(40)]
                ),
                "rating": self.choice(_RATINGS),
                "type": self.choice(["movie", "tv_show", ""]),
            },
            "genre_film_work": {
                "film_work_id": self.maybe(self.id("film_work")),
                "genre_id": self.maybe(self.id("genre")),
            },
            "person_film_work": {
                "film_work_id": self.id("film_work"),
                "person_id": self.id("person"),
                "role": self.choice(_ROLES),
            },
        }[table]

    def table(self):
        return self.choices(list(_STORED_ROW_COUNTS), [1, 4, 4, 3, 5])[0]

    def as_json(self, fields):
        """Serialize ``fields`` as JSON, occasionally returning a malformed payload."""
        text = json.dumps(fields, ensure_ascii=self.random() < 0.5)
        malformed = [
            None,
            "",
            "null",
            "7",
            f"[{text}]",
            text[:-1],
            f"{text}}}",
            f"{text},{text}",
        ]
        return (
            self.choice(malformed)
            if self.random() < 0.08
            else self.choice([text, f" {text}\n"])
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_stored_rows(rng, table):
    return [
        {
            "id": uuid_of(_FIRST_ID[table] + i),
            "creation_date": rng.maybe(date(1999, 12, 31)),
            "created": rng.choice(_TIMESTAMPS),
            "modified": rng.choice(_TIMESTAMPS) if rng.random() < 0.4 else at(-900),
            **rng.values(table),
        }
        for i in range(_STORED_ROW_COUNTS[table])
    ]


def _generate_legacy_row(rng, row_no):
    table = rng.table()
    fields = {
        "id": rng.id(table),
        **rng.values(table),
        "note": rng.choice([None, "x", 1, [1]]),
    }
    if rng.random() < 0.4:
        fields["id"] = uuid_of(rng.randrange(1, 120))
    for name, value in fields.items():
        if name.endswith("id") and value and rng.random() < 0.2:
            variants = [
                value.upper(),
                f"{{{value}}}",
                f"urn:uuid:{value}",
                value.replace("-", ""),
            ]
            fields[name] = rng.choice(
                [*variants, *variants, "", 7, value[1:], f"{value}\n"]
            )
    if "rating" in fields:
        fields["rating"] = rng.choice(
            [None, 5.5, "5.5", 10, "-1", 0, "7,5", "", "NaN", True]
        )
        fields["title"] = rng.choice([fields["title"], fields["title"], 1984])
    if rng.random() < 0.2:
        del fields[rng.choice(list(fields))]
    is_single_row_file = row_no % 40 == 0
    return {
        "row_no": row_no * 3 - 50,
        "source_file": (
            f"small {row_no}"
            if is_single_row_file
            else rng.choice(["a.db", "_b/ü 1%.db"])
        ),
        "table_name": (
            rng.choice(["film_award", "Person"]) if rng.random() < 0.04 else table
        ),
        "payload": rng.as_json(fields),
    }


def _generate_change(rng, change_id):
    table = rng.table()
    op = rng.choice(["insert", "update", "update", "delete"])
    minute = rng.choice([30, 30, 7]) * rng.randrange(12) + rng.choice(
        [0, 3 * 24 * 60 - 120]
    )
    values = {name: rng.maybe(value) for name, value in rng.values(table).items()}
    if table == "film_work" and rng.random() < 0.4:
        values = {"title": "Same", "rating": float("nan")}
    return {
        "change_id": change_id,
        "table_name": "film_award" if rng.random() < 0.02 else table,
        "op": op,
        "row_id": rng.id(table),
        "modified": at(minute - rng.choice([0, 0, 30, 200])),
        "committed_at": at(minute, rng.choice([0, 0, 1])),
        **({} if op == "delete" else values),
    }


def _generate_document(rng, film_id):
    def generate_array(factory):
        return rng.maybe([rng.maybe(factory()) for _ in range(rng.randrange(4))])

    def generate_person():
        return {
            "id": rng.maybe(rng.id("person")),
            "name": rng.maybe(rng.choice(_NAMES)),
        }

    return {
        "id": film_id,
        "imdb_rating": rng.choice([None, 0.0, 5.5]),
        "title": rng.maybe(rng.choice(_TITLES)),
        "description": rng.maybe(rng.text()),
        "genre": generate_array(lambda: rng.choice(_GENRE_NAMES)),
        **{
            field: generate_array(lambda: rng.choice(_NAMES))
            for field in ("director", "actors_names", "writers_names")
        },
        "actors": generate_array(generate_person),
        "writers": generate_array(generate_person),
    }


def _generate_bulk_action(rng, action_no):
    index = rng.choice(["movies"] * 5 + ["persons", "persons", "genres", "Movies"])
    table = {"persons": "person", "genres": "genre"}.get(index, "film_work")
    body = (
        _generate_document(rng, rng.maybe("x"))
        if table == "film_work"
        else rng.values(table)
    )
    schema_edge_cases = [
        {"Title": None},
        {"extra": {"deep": 1}},
        {"actors": [{"id": "p", "name": "n", "age": 3}, {"age": None, "Name": "n"}]},
        {"writers": {"id": "p", "role": "w"}},
        {"actors": ['{"age": 3}', 5, []], "genre": "[null]"},
        {"description": '{"quoted": 1}', "id": 7},
    ]
    if rng.random() < 0.35:
        body |= rng.choice(schema_edge_cases)
    return {
        "action_no": action_no,
        "sent_at": at(action_no),
        "index_name": index,
        "doc_id": rng.maybe(rng.id(table)),
        "body": rng.as_json(body),
    }


def _generate_search_request(rng, request_id):
    kind = rng.choice(["words", "words", "phrase", "person", "prefix"])
    queries_by_kind = {
        "words": [rng.text(3), rng.text(1), "islnad кнгиа q islnad", "zzzzzzzz 𝐚"],
        "phrase": [rng.text(2), rng.text(3), "island the island", "islands island"],
        "person": [rng.choice(_NAMES), "ann", "LEE ann ann"],
        "prefix": ["t", "TWIN", " ", "100%", "1_", "é", "🎬", "the ", "zed and more"],
    }
    return {
        "request_id": request_id,
        "kind": kind,
        "query_text": rng.choice(queries_by_kind[kind] * 4 + [None, "", "the of"]),
        "genre_name": rng.choice([None, None, "Drama", "Western"]),
        "min_rating": rng.choice([None, None, 0.0, 5.5]),
        "person_id": rng.choice([None, None, rng.id("person")]),
    }


def generate_edge_case_tables(seed=1):
    """Generate rows for all input tables, keyed by table name."""
    rng = _DataGenerator(seed)
    tables = {table: _generate_stored_rows(rng, table) for table in _STORED_ROW_COUNTS}
    tables["person"][1] |= {"full_name": PLACEHOLDER_NAME, "modified": at(-300)}
    for film, title in zip(tables["film_work"], ["Twin", " twin\t", "TWIN\n", " "] * 5):
        film["title"] = title
    indexed = [
        _generate_document(rng, uuid_of(_FIRST_ID["film_work"] + n))
        for n in range(30, 70)
    ]
    indexed[0]["imdb_rating"], indexed[1]["imdb_rating"] = float("nan"), float("-inf")
    watermarks = [
        ("film_work_modified", at(-600)),
        ("film_work_modified", at(-2000)),
        ("genre_modified", at(-600)),
        ("person_modified", at(-600, 1)),
        ("genres_table", None),
        ("retired_feed", at(0)),
    ]
    stop_words = {"en": "the of and a", "ru": "и еще на dog", "de": "quiet the"}
    return tables | {
        "legacy_rows": [_generate_legacy_row(rng, n) for n in range(600)],
        "catalogue_changes": rng.with_copies(
            [_generate_change(rng, n * 7 - 20) for n in range(300)]
        ),
        "bulk_actions": rng.with_copies(
            [_generate_bulk_action(rng, n) for n in range(250)]
        ),
        "search_requests": [_generate_search_request(rng, n) for n in range(90)],
        "indexed_movies": indexed,
        "sync_marks": [
            {"feed": feed, "high_water": ts, "saved_at": at(0)}
            for feed, ts in watermarks
        ],
        "stop_words": [
            {"word": word, "lang": lang}
            for lang in stop_words
            for word in stop_words[lang].split()
        ],
    }
