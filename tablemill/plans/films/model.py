"""The normalized film model: transformations and integrity constraints for its 21 tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.concurrency import once
from tablemill.functions.lists import explode_without_recompute
from tablemill.functions.text import NULL_MARKER
from tablemill.operators.dimensions import (
    build_dimension_by_frequency,
    build_dimensions,
    with_surrogate_key,
)
from tablemill.operators.integrity import TableConstraints
from tablemill.operators.ordering import with_row_numbers
from tablemill.operators.reshape import explode_with_position, explode_with_labels
from tablemill.plans.films.views import Films
from tablemill.sources.scratch import materialize

T = TypeVar("T")

_TITLE_FK = {"title_id": "title"}
_PERSON_FK = {"person_id": "person"}
_PROFESSION_FK = {"profession_id": "profession"}

# Maps each lookup table to the prefix of its two columns, `<prefix>_id` and `<prefix>_name`.
LOOKUPS = {
    "genre": "genre",
    "title_type": "type",
    "profession": "profession",
    "principal_category": "category",
    "principal_job": "job",
    "akas_region": "region",
    "akas_language": "language",
    "akas_type": "type",
    "akas_attribute": "attribute",
}

# Constraints for every table, ordered from most to least expensive to build.
TABLE_CONSTRAINTS = {
    "akas_title": TableConstraints(
        ("akas_id",),
        flags=("is_original_title",),
        parents={
            **_TITLE_FK,
            "region_id": "akas_region",
            "language_id": "akas_language",
            "attribute_id": "akas_attribute",
        },
    ),
    "title_principals": TableConstraints(
        ("title_id", "person_id", "category_id"),
        parents={
            **_TITLE_FK,
            **_PERSON_FK,
            "category_id": "principal_category",
            "job_id": "principal_job",
        },
    ),
    "principal_character": TableConstraints(
        ("title_id", "person_id", "character_name"), parents=_TITLE_FK | _PERSON_FK
    ),
    "person_profession": TableConstraints(
        ("person_id", "profession_id", "profession_rank"),
        parents=_PERSON_FK | _PROFESSION_FK,
    ),
    "title": TableConstraints(
        ("title_id",), flags=("is_adult",), parents={"type_id": "title_type"}
    ),
    "title_genre": TableConstraints(
        ("title_id", "genre_id"), parents={**_TITLE_FK, "genre_id": "genre"}
    ),
    "principal_job": TableConstraints(("job_id",)),
    "person": TableConstraints(("person_id",), names=("person_name",)),
    "person_title_known_for": TableConstraints(
        ("person_id", "title_id"), parents=_PERSON_FK | _TITLE_FK
    ),
    "title_episode": TableConstraints(("title_episode_id",), parents=_TITLE_FK),
    "title_rating": TableConstraints(("title_id",), parents=_TITLE_FK),
    "title_crew": TableConstraints(
        ("title_id", "person_id", "profession_id"),
        parents=_TITLE_FK | _PERSON_FK | _PROFESSION_FK,
    ),
    "akas_title_type": TableConstraints(
        ("akas_id", "type_id"),
        parents={"akas_id": "akas_title", "type_id": "akas_type"},
    ),
    "akas_attribute": TableConstraints(("attribute_id",)),
    "akas_language": TableConstraints(("language_id",)),
    "akas_region": TableConstraints(("region_id",)),
    "akas_type": TableConstraints(("type_id",), names=("type_name",)),
    "genre": TableConstraints(("genre_id",), names=("genre_name",)),
    "title_type": TableConstraints(("type_id",), names=("type_name",)),
    "profession": TableConstraints(("profession_id",)),
    "principal_category": TableConstraints(("category_id",)),
}


def akas_sort_order() -> list[Column | str]:
    """Return the sort keys used to assign `akas_id`: by title, with original titles first."""
    text_cols = ["title", "region", "language", "type_1", "type_2", "attribute"]
    return ["title_id", F.desc("is_original_title"), *text_cols]


def explode_crew_roles(crew: DataFrame) -> DataFrame:
    """Explode the crew arrays into one row per `title_id`, `crew_role` and `person_id`."""
    role_arrays = {"director": F.col("directors"), "writer": F.col("writers")}
    return explode_with_labels(
        crew, ["title_id"], role_arrays, "person_id", "crew_role"
    )


def _explode_lookup_values(df: DataFrame, arrays: dict[str, Column]) -> DataFrame:
    return explode_with_labels(df, [], arrays, "name", "dimension")


def _synchronized_cache(build: Callable[[Model], T]) -> Callable[[Model], T]:
    """Memoize a method so that concurrent table builds share it, as assigning ids runs Spark jobs."""
    return wraps(build)(lambda model: model.shared(build))


class Model:
    """Builds the model from one set of dumps, one method per table. Lookups return `id` and `name`."""

    def __init__(self, films: Films):
        self.films = films
        self.shared = once(lambda build: build(self))

    def table(self, name: str) -> DataFrame:
        """Return the named table with its output column names."""
        if name not in TABLE_CONSTRAINTS:
            raise KeyError(f"the model has no table {name!r}")
        df = getattr(self, name)()
        prefix = LOOKUPS.get(name)
        return df.toDF(f"{prefix}_id", f"{prefix}_name") if prefix else df

    # Titles

    @_synchronized_cache
    def _title_lookups(self) -> dict[str, DataFrame]:
        arrays = {"genre": F.col("genres"), "type": F.array("title_type")}
        return build_dimensions(
            _explode_lookup_values(self.films.titles, arrays), list(arrays)
        )

    def genre(self) -> DataFrame:
        return self._title_lookups()["genre"]

    def title_type(self) -> DataFrame:
        return self._title_lookups()["type"]

    def title(self) -> DataFrame:
        keyed_df = with_surrogate_key(
            self.films.titles, self.title_type(), F.col("title_type"), "type_id"
        )
        return keyed_df.select(
            "title_id",
            "type_id",
            "primary_title",
            "original_title",
            "is_adult",
            "start_year",
            "end_year",
            "run_time_minutes",
        )

    def title_genre(self) -> DataFrame:
        exploded_df = self.films.titles.select(
            "title_id", explode_without_recompute("genres").alias("genre")
        )
        return with_surrogate_key(
            exploded_df, self.genre(), F.col("genre"), "genre_id"
        ).drop("genre")

    def title_episode(self) -> DataFrame:
        return self.films.episodes.withColumnRenamed("series_id", "title_id")

    def title_rating(self) -> DataFrame:
        return self.films.ratings

    # People

    def person(self) -> DataFrame:
        return self.films.people.select(
            "person_id", "person_name", "birth_year", "death_year"
        )

    @_synchronized_cache
    def profession(self) -> DataFrame:
        return build_dimension_by_frequency(
            self.films.people, explode_without_recompute("professions")
        )

    def person_profession(self) -> DataFrame:
        ranked_df = explode_with_position(
            self.films.people,
            ["person_id"],
            F.col("professions"),
            "profession",
            "profession_rank",
        ).dropna(subset="profession")
        keyed_df = with_surrogate_key(
            ranked_df, self.profession(), F.col("profession"), "profession_id"
        )
        return keyed_df.select("person_id", "profession_id", "profession_rank")

    def person_title_known_for(self) -> DataFrame:
        return self.films.people.select(
            "person_id", explode_without_recompute("known_for").alias("title_id")
        )

    # Credits

    @_synchronized_cache
    def _credit_lookups(self) -> dict[str, DataFrame]:
        arrays = {"category": F.array("category"), "job": F.array("job")}
        return build_dimensions(
            _explode_lookup_values(self.films.credits, arrays),
            list(arrays),
            by_frequency=arrays,
        )

    @_synchronized_cache
    def principal_category(self) -> DataFrame:
        """Materialize categories separately from the large job lookup, for an accurate size estimate."""
        return materialize(self._credit_lookups()["category"])

    def principal_job(self) -> DataFrame:
        return self._credit_lookups()["job"]

    def principal_character(self) -> DataFrame:
        character_name = explode_without_recompute("characters").alias("character_name")
        return self.films.named_credits.select(
            "title_id", "person_id", character_name
        ).distinct()

    def title_principals(self) -> DataFrame:
        """Replace names with surrogate keys before deduplicating, so only integers are shuffled."""
        df = self.films.credits
        df = with_surrogate_key(
            df, self.principal_category(), F.col("category"), "category_id"
        )
        df = with_surrogate_key(df, self.principal_job(), F.col("job"), "job_id")
        return df.select("title_id", "person_id", "category_id", "job_id").distinct()

    def title_crew(self) -> DataFrame:
        """Return directors and writers, dropping any role missing from the profession lookup."""
        # Profession names are unique, so the broadcast side has at most two rows.
        roles_df = F.broadcast(
            self.profession().filter(F.col("name").isin("director", "writer"))
        )
        keyed_df = with_surrogate_key(
            explode_crew_roles(self.films.crew),
            roles_df,
            F.col("crew_role"),
            "profession_id",
        )
        return keyed_df.select("title_id", "person_id", "profession_id").dropna(
            subset="profession_id"
        )

    # Alternative titles

    @_synchronized_cache
    def numbered_akas(self) -> DataFrame:
        """Deduplicate the alternative titles and prepend a consecutive `akas_id` column."""
        akas = self.films.akas
        numbered_df = with_row_numbers(akas.distinct(), akas_sort_order(), "akas_id")
        return numbered_df.select("akas_id", *akas.columns)

    @_synchronized_cache
    def _akas_lookups(self) -> dict[str, DataFrame]:
        """Build the alternative title lookups. Attribute frequencies are counted after deduplication."""
        akas = self.films.akas
        arrays = {name: F.array(name) for name in ("region", "language")}
        arrays["type"] = F.array("type_1", "type_2")
        attributes_df = akas.filter(F.col("attribute") != NULL_MARKER).distinct()
        values_df = _explode_lookup_values(akas, arrays).union(
            attributes_df.select(F.lit("attribute"), "attribute")
        )
        return build_dimensions(
            values_df, [*arrays, "attribute"], by_frequency=["attribute"]
        )

    def akas_region(self) -> DataFrame:
        return self._akas_lookups()["region"]

    def akas_language(self) -> DataFrame:
        return self._akas_lookups()["language"]

    def akas_type(self) -> DataFrame:
        return self._akas_lookups()["type"]

    def akas_attribute(self) -> DataFrame:
        return self._akas_lookups()["attribute"]

    def akas_title(self) -> DataFrame:
        """Return alternative titles. Originals get a null `region_id`, even if the source has a region."""
        region = F.when(F.col("is_original_title") == 0, F.col("region"))
        df = with_surrogate_key(
            self.numbered_akas(), self.akas_region(), region, "region_id"
        )
        df = with_surrogate_key(
            df, self.akas_language(), F.col("language"), "language_id"
        )
        df = with_surrogate_key(
            df, self.akas_attribute(), F.col("attribute"), "attribute_id"
        )
        return df.select(
            "akas_id",
            "title_id",
            F.col("title").alias("akas_title"),
            "region_id",
            "language_id",
            "attribute_id",
            "is_original_title",
        )

    def akas_title_type(self) -> DataFrame:
        types = F.array_distinct(F.array("type_1", "type_2"))
        exploded_df = (
            self.numbered_akas()
            .select("akas_id", F.explode(types).alias("type"))
            .dropna()
        )
        return with_surrogate_key(
            exploded_df, self.akas_type(), F.col("type"), "type_id"
        ).drop("type")
