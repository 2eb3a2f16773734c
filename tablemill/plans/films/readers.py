"""Parsers for the dumps' list and numeric fields, in standard and legacy-compatible variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions import numbers
from tablemill.functions.lists import (
    distinct_elements,
    distinct_ids,
    is_present,
    parse_json_string_array,
    split_literal,
)
from tablemill.functions.text import NULL_MARKER

# A person's professions are ranked, and the model keeps only the top N.
MAX_PROFESSIONS = 3


def _parse_first_professions(text: Column) -> Column:
    return F.slice(split_literal(text), 1, MAX_PROFESSIONS)


class Readers:
    """Standard field parsers: invalid numbers become null, and lists are parsed in full."""

    def year(self, text: Column) -> Column:
        return numbers.whole_number(text)

    def votes(self, text: Column) -> Column:
        return numbers.whole_number(text)

    def rating(self, text: Column) -> Column:
        return numbers.rounded_number(text)

    def genres(self, text: Column) -> Column:
        return distinct_elements(split_literal(text))

    def professions(self, text: Column) -> Column:
        """Parse the first `MAX_PROFESSIONS` entries, replacing missing values with null."""
        return F.transform(
            _parse_first_professions(text), lambda name: F.when(is_present(name), name)
        )

    def characters(self, text: Column) -> Column:
        """Parse a JSON array of names, falling back to treating the whole text as one name."""
        return F.when(
            is_present(text), F.coalesce(parse_json_string_array(text), F.array(text))
        )

    def crew(self, directors: Column, writers: Column) -> tuple[Column, Column]:
        return distinct_ids(split_literal(directors)), distinct_ids(
            split_literal(writers)
        )


class LegacyReaders(Readers):
    """Parsers that reproduce the legacy single-node loader, for comparing results during a migration."""

    def year(self, text: Column) -> Column:
        return numbers.parse_leading_integer(text)

    def votes(self, text: Column) -> Column:
        return numbers.parse_leading_integer(text)

    def rating(self, text: Column) -> Column:
        return F.round(numbers.parse_leading_double(text), 1)

    def genres(self, text: Column) -> Column:
        """Split into at most three genres, leaving any remainder in the third element."""
        return distinct_elements(split_literal(text, limit=3))

    def professions(self, text: Column) -> Column:
        """Parse professions, treating the null marker as a valid value."""
        return F.transform(
            _parse_first_professions(text), lambda name: F.when(name != "", name)
        )

    def characters(self, text: Column) -> Column:
        """Parse names without unescaping. Pipes act as delimiters, and a trailing empty name is dropped."""
        pipe_delimited = F.regexp_replace(
            F.replace(text, F.lit('","'), F.lit("|")), r'\["|"\]', ""
        )
        names = F.split(F.regexp_replace(pipe_delimited, r"\|\z", ""), r"\|")
        return F.when((text != NULL_MARKER) & (pipe_delimited != ""), names)

    def crew(self, directors: Column, writers: Column) -> tuple[Column, Column]:
        """Parse director and writer ids, truncating both lists to the length of the shorter one."""
        crew_cols = directors, writers
        min_length = F.least(
            *(
                F.when(text != "", F.size(split_literal(text))).otherwise(0)
                for text in crew_cols
            )
        )
        director_ids, writer_ids = (
            distinct_ids(F.slice(split_literal(text), 1, min_length))
            for text in crew_cols
        )
        return director_ids, writer_ids
