"""Definitions of the stored tables, the document indexes and the change feeds that connect them.

Validation, key checks, cascading deletes and strict mappings all derive from these definitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

ROLES = ("actor", "director", "writer")

# Shared by all unidentified contributors, which makes this person a hot key in the credits.
PLACEHOLDER_NAME = "Name Unknown"


@dataclass(frozen=True, kw_only=True)
class TableSchema:
    """Name, column types and primary key of a table."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ("id",)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class Field:
    """Definition of a field in a source row.

    ``default`` applies to a missing field but never to an explicit null. ``parent`` is the table
    referenced by a foreign key; deleting a parent row cascades to the rows that reference it.
    """

    name: str
    kind: Literal["uuid", "text", "number"] = "text"
    required: bool = True
    default: float | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None


@dataclass(frozen=True, kw_only=True)
class TableSpec(TableSchema):
    """Schema of a stored table, with validation rules for incoming rows."""

    fields: tuple[Field, ...]
    unique_key: tuple[str, ...] = ()

    @property
    def field_names(self) -> list[str]:
        return [field_spec.name for field_spec in self.fields]

    @property
    def value_names(self) -> list[str]:
        return [name for name in self.field_names if name not in self.key]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field_spec for field_spec in self.fields if field_spec.parent]

    @property
    def stamped(self) -> bool:
        """Whether writes set the ``created`` and ``modified`` timestamps; false for link tables."""
        return "modified" in self.columns


@dataclass(frozen=True, kw_only=True)
class IndexSpec(TableSchema):
    """Schema of a document table: one document per ``source`` row, with no undeclared fields."""

    source: str
    required: tuple[str, ...]
    nested: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def lists(self) -> list[str]:
        return [
            name
            for name, data_type in self.columns.items()
            if data_type.startswith("array")
        ]


@dataclass(frozen=True)
class Feed:
    """A change feed that tracks one table's ``modified`` column to update one index."""

    name: str
    table: str
    index: str


_ID_FIELD = Field("id", "uuid")
_FILM_ID_FIELD = Field("film_work_id", "uuid", parent="film_work")
_DESCRIPTION_FIELD = Field("description", required=False)
_TIMESTAMP_COLUMNS = {"created": "timestamp", "modified": "timestamp"}

GENRE = TableSpec(
    name="genre",
    columns={
        "id": "string",
        "name": "string",
        "description": "string",
        **_TIMESTAMP_COLUMNS,
    },
    fields=(_ID_FIELD, Field("name"), _DESCRIPTION_FIELD),
    unique_key=("name",),
)
PERSON = TableSpec(
    name="person",
    columns={"id": "string", "full_name": "string", **_TIMESTAMP_COLUMNS},
    fields=(_ID_FIELD, Field("full_name")),
    unique_key=("full_name",),
)
FILM_WORK = TableSpec(
    name="film_work",
    columns={
        "id": "string",
        "title": "string",
        "description": "string",
        "creation_date": "date",
        "rating": "double",
        "type": "string",
        **_TIMESTAMP_COLUMNS,
    },
    fields=(
        _ID_FIELD,
        Field("title"),
        _DESCRIPTION_FIELD,
        Field("rating", "number", required=False, default=0.0),
        Field("type"),
    ),
)
GENRE_FILM_WORK = TableSpec(
    name="genre_film_work",
    columns={
        "id": "string",
        "genre_id": "string",
        "film_work_id": "string",
        "created": "timestamp",
    },
    fields=(_ID_FIELD, _FILM_ID_FIELD, Field("genre_id", "uuid", parent="genre")),
    unique_key=("film_work_id", "genre_id"),
)
PERSON_FILM_WORK = TableSpec(
    name="person_film_work",
    columns={
        "id": "string",
        "person_id": "string",
        "film_work_id": "string",
        "role": "string",
        "created": "timestamp",
    },
    fields=(
        _ID_FIELD,
        _FILM_ID_FIELD,
        Field("person_id", "uuid", parent="person"),
        Field("role", allowed=ROLES),
    ),
    unique_key=("film_work_id", "person_id", "role"),
)

ENTITY_TABLES = (GENRE, PERSON, FILM_WORK)
LINK_TABLES = (GENRE_FILM_WORK, PERSON_FILM_WORK)
# In load order: parent tables come before the link tables that reference them.
TABLES = ENTITY_TABLES + LINK_TABLES

_PEOPLE_TYPE = "array<struct<id:string,name:string>>"

MOVIES = IndexSpec(
    name="movies",
    source="film_work",
    columns={
        "id": "string",
        "imdb_rating": "double",
        "genre": "array<string>",
        "title": "string",
        "description": "string",
        "director": "array<string>",
        "actors_names": "array<string>",
        "writers_names": "array<string>",
        "actors": _PEOPLE_TYPE,
        "writers": _PEOPLE_TYPE,
    },
    required=("id", "title", "genre"),
    nested={"actors": ("id", "name"), "writers": ("id", "name")},
)
GENRES = IndexSpec(
    name="genres",
    source="genre",
    columns={"id": "string", "name": "string", "description": "string"},
    required=("id", "name"),
)
PERSONS = IndexSpec(
    name="persons",
    source="person",
    columns={"id": "string", "full_name": "string"},
    required=("id", "full_name"),
)
INDEXES = (MOVIES, GENRES, PERSONS)

FEEDS = (
    Feed("film_work_modified", "film_work", "movies"),
    Feed("genre_modified", "genre", "movies"),
    Feed("person_modified", "person", "movies"),
    Feed("genres_table", "genre", "genres"),
    Feed("persons_table", "person", "persons"),
)

LEGACY_ROWS = TableSchema(
    name="legacy_rows",
    columns={
        "row_no": "bigint",
        "source_file": "string",
        "table_name": "string",
        "payload": "string",
    },
    key=("row_no",),
)
CATALOGUE_CHANGES = TableSchema(
    name="catalogue_changes",
    columns={
        "change_id": "bigint",
        "table_name": "string",
        "op": "string",
        "row_id": "string",
        "modified": "timestamp",
        "committed_at": "timestamp",
        **{name: spec.columns[name] for spec in TABLES for name in spec.value_names},
    },
    key=("change_id",),
)
SYNC_MARKS = TableSchema(
    name="sync_marks",
    columns={"feed": "string", "high_water": "timestamp", "saved_at": "timestamp"},
    key=("feed", "saved_at"),
)
INDEXED_MOVIES = TableSchema(name="indexed_movies", columns=MOVIES.columns)
BULK_ACTIONS = TableSchema(
    name="bulk_actions",
    columns={
        "action_no": "bigint",
        "sent_at": "timestamp",
        "index_name": "string",
        "doc_id": "string",
        "body": "string",
    },
    key=("action_no",),
)
STOP_WORDS = TableSchema(
    name="stop_words",
    columns={"word": "string", "lang": "string"},
    key=("word", "lang"),
)
SEARCH_REQUESTS = TableSchema(
    name="search_requests",
    columns={
        "request_id": "bigint",
        "kind": "string",
        "query_text": "string",
        "genre_name": "string",
        "min_rating": "double",
        "person_id": "string",
    },
    key=("request_id",),
)


def get_index_feeds(index: IndexSpec) -> list[Feed]:
    """Return the change feeds that update ``index``."""
    return [feed for feed in FEEDS if feed.index == index.name]
