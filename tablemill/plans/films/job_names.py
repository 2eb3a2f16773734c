"""Normalize and canonicalize the free-text job names in the credits."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.text import NULL_MARKER, map_values, words
from tablemill.operators.joins import skew_aware_join
from tablemill.operators.reshape import union_with_labels
from tablemill.sources.files import Location
from tablemill.sources.scratch import materialize
from tablemill.sources.tables import read_table

LABELS_SCHEMA = "label_id bigint, job string, language string, work_name string"

STOP_WORDS = ["the", "by"]
LINKING_WORDS = "a an and based da de di from of on por upon von".split()

# Maps each canonical term to its synonyms and translations, written without accents.
GLOSSARY = {
    "script": (
        "screenplay",
        "teleplay",
        "scenario",
        "drehbuch",
        "guion",
        "sceneggiatura",
        "roteiro",
    ),
    "story": ("histoire", "historia", "soggetto", "argumento"),
    "dialogue": ("dialog", "dialogs", "dialogues", "dialoge", "dialogos", "dialoghi"),
    "adapted": ("adaptation", "adaption", "adaptacion", "adattamento", "bearbeitung"),
    "created": ("creator", "createur", "creador"),
    "writer": ("written", "author", "auteur", "autor"),
    "novel": ("roman", "novela", "romanzo"),
    "idea": ("idee", "concept"),
    "director": ("directed", "realisateur", "regie", "regisseur", "regia"),
    "producer": ("produced", "producteur", "produzent", "productor", "produttore"),
    "editor": ("edited", "editing", "montage", "montaje", "schnitt"),
    "music": (
        "composer",
        "original music",
        "compositeur",
        "musique",
        "musik",
        "musica",
    ),
    "lyrics": ("lyricist", "paroles", "liedtext", "letra"),
    "camera": ("kamera", "camara"),
    "cinematographer": ("cinematography", "director of photography", "photographed"),
}

# A typo is only corrected to a spelling that is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 10

# Minimum fraction of a word's uses outside parentheses for it to be a job term, not an annotation.
OPEN_SHARE = 0.1

# Minimum fraction of a normalized name's labels that must agree for the label to be accepted.
MIN_LABEL_AGREEMENT = 0.75

# Matches the subject of a job: a quoted title or a trailing "on ..." clause.
_SUBJECT_PATTERN = r'(?is)(?<=[\p{L}\p{M}\p{Nd})])[\s:,(]++(?:["“«].*|(?<!based\s)(?:on|about|for)\s.*)'
_PARENTHETICAL_PATTERN = r"(?s)(?<=[\p{L}\p{M}\p{Nd}])[\s:,]*+\(.*"

# Map accented Latin letters to their base letters.
_NFD_DECOMPOSITIONS = {
    chr(code): unicodedata.normalize("NFD", chr(code)) for code in range(0xC0, 0x250)
}
_UNACCENTED_LETTERS = {
    letter: parts[0] for letter, parts in _NFD_DECOMPOSITIONS.items() if len(parts) > 1
}


def _count_spellings(credits_df: DataFrame, *group_cols: str) -> DataFrame:
    non_null_df = credits_df.filter(F.col("job").isNotNull())
    return non_null_df.groupBy(F.col("job").alias("job_name"), *group_cols).agg(
        F.count("*").alias("credits")
    )


def _to_word_set(tokens: Column, stop_words: list[str]) -> Column:
    return F.sort_array(F.array_except(tokens, F.lit(stop_words)))


def _most_frequent(col_name: str) -> Column:
    return F.min_by(col_name, F.struct(-F.col("credits"), col_name))


def group_job_variants(credits_df: DataFrame) -> DataFrame:
    """Group jobs that differ only in case, punctuation, stop words or word order."""
    group_key = F.array_join(_to_word_set(words(F.col("job_name")), STOP_WORDS), " ")
    jobs_df = materialize(
        _count_spellings(credits_df).withColumn("group_key", group_key)
    )
    groups_df = jobs_df.groupBy("group_key").agg(
        _most_frequent("job_name").alias("preferred_name"),
        F.sum("credits").alias("group_credits"),
    )
    joined_df = skew_aware_join(jobs_df, groups_df, "group_key")
    return joined_df.select(*jobs_df.columns, "preferred_name", "group_credits")


def read_labels(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the table of manually labelled job names, or return None if it does not exist."""
    labels_exist = Location(spark, f"{folder}/job_labels.parquet").exists()
    return (
        read_table(spark, folder, "job_labels", LABELS_SCHEMA) if labels_exist else None
    )


def canonicalize_jobs(
    credits_df: DataFrame,
    labels_df: DataFrame | None = None,
    glossary: Mapping[str, Sequence[str]] = GLOSSARY,
) -> DataFrame:
    """Map each job to a canonical name: `job_name`, `credits`, `merged_job`, `merged_credits`.

    Each job is stripped of its subject and annotations (`novel "Dust" (uncredited)` becomes
    `novel`) and tokenized into a word set. Typos are corrected using frequencies in the data, and
    the glossary normalizes synonyms and translations. Normalized names with the same label in
    `labels_df` (`job`, `work_name`) are also merged. Each group is named after its most credited
    phrase.
    """
    spellings_df = _count_spellings(credits_df, "category").withColumn(
        "work_name", F.lit(None).cast("string")
    )
    if labels_df is not None:
        valid_labels_df = labels_df.filter(
            F.isnotnull("work_name") & (F.col("job") != NULL_MARKER)
        )
        spellings_df = spellings_df.unionByName(
            _count_spellings(valid_labels_df, "work_name"), allowMissingColumns=True
        )
    jobs_df = _add_word_sets(spellings_df)
    corrected_df = skew_aware_join(jobs_df, _find_typo_corrections(jobs_df), "words")
    normalized_name = _apply_glossary(F.coalesce("mended", "words"), glossary)
    normalized_df = materialize(
        corrected_df.withColumn("wording", normalized_name).drop("words", "mended")
    )

    resolved_labels_df = _resolve_labels(normalized_df.dropna(subset="work_name"))
    credited_jobs_df = skew_aware_join(
        normalized_df.filter("work_name IS NULL").drop("work_name"),
        resolved_labels_df,
        "wording",
    )
    group_key = F.struct(
        "work_name", F.when(F.isnull("work_name"), F.col("wording"))
    ).alias("work")
    job_counts_df = materialize(
        credited_jobs_df.groupBy("job_name", "phrase", group_key).agg(
            F.sum("credits").alias("credits")
        )
    )
    canonical_df = (
        job_counts_df.groupBy("work", "phrase")
        .agg(F.sum("credits").alias("credits"))
        .groupBy("work")
        .agg(
            _most_frequent("phrase").alias("merged_job"),
            F.sum("credits").alias("merged_credits"),
        )
    )
    return skew_aware_join(job_counts_df, canonical_df, "work").drop("work", "phrase")


def _add_word_sets(spellings_df: DataFrame) -> DataFrame:
    """Add the cleaned `phrase` and its sorted `words` to each spelling.

    Words in parentheses are kept only if they all occur often enough outside parentheses, so
    `producer (executive)` keeps its second word and `producer (uncredited)` does not.
    """
    stop_words = STOP_WORDS + LINKING_WORDS
    tokenized_df = materialize(
        spellings_df.withColumn(
            "phrase", F.trim(F.regexp_replace("job_name", _SUBJECT_PATTERN, ""))
        )
        .withColumn("bare", F.regexp_replace("phrase", _PARENTHETICAL_PATTERN, ""))
        .withColumn("words", _to_word_set(_normalize_words("phrase"), stop_words))
        .withColumn("open_words", _to_word_set(_normalize_words("bare"), stop_words))
    )
    occurrences_df = tokenized_df.select(
        "phrase", "open_words", F.explode("words").alias("word")
    )
    is_outside_parens = F.array_contains("open_words", F.col("word"))
    word_stats_df = occurrences_df.groupBy("word").agg(
        F.avg(is_outside_parens.cast("int")).alias("share")
    )
    annotated_phrases_df = (
        skew_aware_join(
            occurrences_df.filter(~is_outside_parens),
            word_stats_df.filter(F.col("share") < OPEN_SHARE),
            "word",
            "semi",
        )
        .select("phrase", F.lit(True).alias("has_remark"))
        .distinct()
    )
    cleaned_cols = {
        name: F.when(F.col("has_remark"), F.col(stripped_col)).otherwise(F.col(name))
        for name, stripped_col in (("phrase", "bare"), ("words", "open_words"))
    }
    jobs_df = skew_aware_join(tokenized_df, annotated_phrases_df, "phrase").withColumns(
        cleaned_cols
    )
    return materialize(jobs_df.select(*spellings_df.columns, *cleaned_cols))


def _apply_glossary(word_set: Column, glossary: Mapping[str, Sequence[str]]) -> Column:
    """Replace synonyms with canonical terms, first per word and then for the joined phrase."""
    synonym_map = {
        " ".join(sorted(set(synonym.split()) - set(LINKING_WORDS))): canonical_term
        for canonical_term, synonyms in glossary.items()
        for synonym in synonyms
    }
    mapped_words = F.transform(
        word_set, lambda word: F.coalesce(map_values(word, synonym_map), word)
    )
    phrase = F.array_join(F.sort_array(F.array_distinct(mapped_words)), " ")
    return F.coalesce(map_values(phrase, synonym_map), phrase)


def _resolve_labels(labelled_df: DataFrame) -> DataFrame:
    """Resolve each `wording` to a `work_name` by majority vote, or null if agreement is too low.

    An unlabelled multi-word `wording` inherits the label of those with one extra word:
    `unit director` is inferred from `second unit director`.
    """
    votes_df = labelled_df.groupBy("wording", "work_name").agg(
        F.sum("credits").alias("votes")
    )
    tokens = F.split("wording", " ")
    subphrases = F.transform(
        tokens, lambda word: F.array_join(F.array_remove(tokens, word), " ")
    )
    implied_votes_df = votes_df.filter(F.size(tokens) > 2).withColumn(
        "wording", F.explode(subphrases)
    )
    vote_totals_df = (
        union_with_labels({"given": votes_df, "implied": implied_votes_df}, "source")
        .groupBy("wording", "source", "work_name")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("wording", "source")
        .agg(
            F.max(F.struct("votes", "work_name")).alias("best"),
            F.sum("votes").alias("votes"),
        )
    )
    majority_label = F.when(
        F.col("best.votes") >= MIN_LABEL_AGREEMENT * F.col("votes"),
        F.col("best.work_name"),
    )
    return vote_totals_df.groupBy("wording").agg(
        F.min_by(majority_label, "source").alias("work_name")
    )


def _normalize_words(col_name: str) -> Column:
    """Strip accents and tokenize, normalizing `co-writer` and `co writer` to `cowriter`."""
    without_marks = F.regexp_replace(col_name, r"(?<=\p{IsLatin})\p{M}+", "")
    unaccented = F.translate(
        without_marks,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return words(F.regexp_replace(unaccented, r"(?i)\bco[- ]", "co"))


def _find_typo_corrections(jobs_df: DataFrame) -> DataFrame:
    """Map `words` to a much more frequent word set one edit away, returned as `mended`.

    Only the most frequent candidate per blocking key is kept, which avoids pairwise comparison.
    A correction is skipped if both word sets have credit categories but share none.
    """
    initial_hash = F.lit(0).cast("bigint")
    word_set_hash = F.aggregate(
        "words", initial_hash, lambda acc, word: acc.bitwiseXOR(F.xxhash64(word))
    )
    # Hash categories into a 64-bit mask to keep the aggregate a fixed size.
    category_bit = F.expr(
        "if(category IS NULL, 0, shiftleft(1L, pmod(hash(category), 64)))"
    )
    word_sets_df = materialize(
        jobs_df.groupBy("words")
        .agg(
            F.sum("credits").alias("credits"),
            F.bit_or(category_bit).alias("categories"),
        )
        .withColumn("digest", word_set_hash)
    )
    blocking_keys_df = materialize(_build_blocking_keys(word_sets_df))
    join_keys = ["other_words", "letters", "slip"]
    best_candidate = F.max(F.struct("credits", "digest", "categories")).alias("best")
    candidates_df = (
        blocking_keys_df.filter("is_offered").groupBy(*join_keys).agg(best_candidate)
    )
    typos_df = (
        skew_aware_join(
            blocking_keys_df.filter("is_sought"), candidates_df, join_keys, "inner"
        )
        .filter(F.col("best.credits") >= TYPO_FREQUENCY_RATIO * F.col("credits"))
        .filter(
            "0 IN (categories, best.categories) OR categories & best.categories != 0"
        )
        .groupBy("digest")
        .agg(F.max("best")["digest"].alias("mended_digest"))
    )
    corrections_df = word_sets_df.select("digest", "words").toDF(
        "mended_digest", "mended"
    )
    return skew_aware_join(
        typos_df.join(word_sets_df, "digest"), corrections_df, "mended_digest"
    ).select("words", "mended")


def _build_blocking_keys(word_sets_df: DataFrame) -> DataFrame:
    """Hash each word and its single-letter deletions, paired with a hash of the set's other words.

    A typo's probe key (`is_sought`) matches the correct spelling's index key (`is_offered`) if a
    letter was deleted, inserted, moved, or overwritten by its neighbour. Any other substitution
    is treated as a different word: `cook` does not match `book`.
    """
    word, position = F.col("word"), F.col("place")
    letter = word.substr(position, F.lit(1))
    without_letter = F.overlay(word, F.lit(""), position, 1)
    is_doubled = letter == word.substr(position + 1, F.lit(1))
    is_first = position == 1
    always = F.lit(True)
    never = F.lit(False)

    def build_key(
        variant: Column, edit_type: Column, is_index_key: Column, is_probe_key: Column
    ) -> Column:
        flags = is_index_key.alias("is_offered"), is_probe_key.alias("is_sought")
        return F.struct(
            F.xxhash64(variant).alias("letters"), edit_type.alias("slip"), *flags
        )

    blocking_keys = F.array(
        build_key(without_letter, F.lit("lost"), always, is_doubled),
        build_key(word, F.lit("lost"), never, is_first),
        build_key(without_letter, F.lit("added"), never, always),
        build_key(word, F.lit("added"), is_first, never),
        build_key(without_letter, letter, always, always),
    )
    other_words_hash = F.col("digest").bitwiseXOR(F.xxhash64(word)).alias("other_words")
    return (
        word_sets_df.withColumn("word", F.explode("words"))
        # Skip numbers and initials, where a one-character difference changes the meaning.
        .filter((F.length(word) > 2) & ~word.rlike(r"\p{Nd}"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length(word))))
        .select(
            "digest", "credits", "categories", other_words_hash, F.inline(blocking_keys)
        )
        .filter("is_offered OR is_sought")
    )
