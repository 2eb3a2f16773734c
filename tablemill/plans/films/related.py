"""Related-title recommendations.

Each trait that two titles share adds to their affinity (the `tie` column), with rarer traits
adding more. Affinities are summed by trait kind. The results match those of scoring every pair of
titles, but only two types of candidate pairs need to be scored:

1. Titles that share a rare person (one with few titles) are all scored within that person's
   group, and the task emits only the top matches for each title.
2. All other traits are common. Titles with identical common traits form an equivalence class,
   represented by its highest-appeal title. Each combination of common traits shared by two classes
   contributes its top classes as candidates. A class that shares only that combination and is not
   a candidate can be pruned, since enough others to fill the list share at least as much and have
   higher appeal.

The weight of each trait kind is learned from the dumps themselves. One person is held out from
each sampled title, and a regression fits the weights with which the remaining affinities best
predict that person's other titles.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.operators.joins import skew_aware_join
from tablemill.operators.matches import find_top_matches_per_group
from tablemill.operators.overlap import SetSimilarityJoin
from tablemill.operators.ranking import top_n_per_key
from tablemill.operators.reshape import union_all
from tablemill.plans.films.model import explode_crew_roles
from tablemill.plans.films.predictions import HOLDOUT_MODULUS
from tablemill.plans.films.views import Films
from tablemill.sources.scratch import materialize

# A "shelf" is a title type combined with an exact set of genres. Every title has the last trait,
# which acts as a fallback so that each title gets a full list of recommendations.
TRAIT_KINDS = ["person", "person and shelf", "shelf", "genre", "well rated"]

# Bayesian prior: ratings are shrunk toward the global mean, which counts as this many votes.
PRIOR_VOTES = 25

# A trait is identified by its kind, a person id, and the hash of a shelf or genre.
_TRAIT_KEY = ["kind", "person_id", "label"]
_FEATURES = [*TRAIT_KINDS[:-1], "appeal"]

# Affinities are stored as integer thousandths, so their sums do not depend on summation order.
_AFFINITY_SCALE = 1000

# Lower bound on fitted weights, so that more shared traits or a better rating never lowers a score.
_MIN_WEIGHT = 1e-4

# A title with more rare people than this is too large to replicate to each person's group.
_WIDEST_CAST = 256

# A recommendation list is three parallel arrays. Maps each element column to its array column.
_LIST_COLUMNS = {"related_title_id": "others", "score": "scores", "reason": "reasons"}


def recommend_related_titles(
    films: Films, count: int = 10, training_titles: int = 5000, crowd: int = 2048
) -> DataFrame:
    """Return `title_id`, `place`, `related_title_id`, `score` and `reason` (the top trait kind).

    The weights are fitted on up to `training_titles` titles, excluding the holdout set. A person
    with more than `crowd` titles is a common trait, which affects the query plan but not the scores.
    """
    titles, total_titles = _compute_title_appeal(films)
    people = films.named_credits.select("title_id", "person_id").unionByName(
        explode_crew_roles(films.crew).drop("crew_role")
    )
    traits = materialize(_extract_traits(titles, people.distinct()))
    traits = materialize(_find_shared_traits(traits, total_titles, crowd))
    profiles = materialize(_build_title_profiles(traits))
    weights = _fit_weights(traits, profiles, count, training_titles)

    recommendations = [
        *_recommend_by_rare_people(traits, profiles, weights, count),
        _recommend_by_common_traits(profiles, weights, count),
    ]
    return _merge_recommendations(union_all(recommendations), count)


def _score_candidates(candidates: DataFrame, weights: list[float]) -> DataFrame:
    """Add `score` and `reason`, the index of the trait kind that contributes most to the score."""
    *affinities, appeal = (
        F.col(name) * weight for name, weight in zip(_FEATURES, weights)
    )
    max_position = F.array_position(
        F.array(*affinities), F.nullif(F.greatest(*affinities), F.lit(0.0))
    )
    reason = (F.coalesce(max_position, F.lit(len(TRAIT_KINDS))) - 1).cast("tinyint")
    return candidates.withColumns({"score": sum(affinities, appeal), "reason": reason})


def _select_top_candidates(
    candidates: DataFrame, weights: list[float], count: int
) -> DataFrame:
    order = [F.desc("score"), "related_title_id"]
    return top_n_per_key(
        _score_candidates(candidates, weights), ["title_id"], order, count
    )


def _collect_recommendations(picks: DataFrame) -> DataFrame:
    collected = picks.groupBy("title_id").agg(
        F.collect_list(F.struct(*_LIST_COLUMNS)).alias("picks")
    )
    return collected.selectExpr(
        "title_id",
        *(f"picks.{field} AS {alias}" for field, alias in _LIST_COLUMNS.items()),
    )


def _merge_recommendations(recommendations: DataFrame, count: int) -> DataFrame:
    """Merge each title's recommendation lists, keeping the highest score among duplicates."""
    entries = F.arrays_zip(
        F.transform("scores", lambda s: -s).alias("cost"), "others", "reasons"
    )
    ranked = F.sort_array(F.flatten(F.collect_list(entries)))
    top_ids = F.slice(F.array_except("others", F.array("title_id")), 1, count)
    first_index = F.array_position("others", F.col("related_title_id")).cast("int") - 1
    return (
        recommendations.repartition("title_id")
        .groupBy("title_id")
        .agg(ranked.alias("ranked"))
        .select("title_id", "ranked.cost", "ranked.others", "ranked.reasons")
        .select("*", F.posexplode(top_ids).alias("index", "related_title_id"))
        .select(
            "title_id",
            (F.col("index") + 1).cast("bigint").alias("place"),
            "related_title_id",
            (-F.get("cost", first_index)).alias("score"),
            F.get(F.lit(TRAIT_KINDS), F.get("reasons", first_index).cast("int")).alias(
                "reason"
            ),
        )
    )


def _recommend_by_rare_people(
    traits: DataFrame, profiles: DataFrame, weights: list[float], count: int
) -> list[DataFrame]:
    """Return lists of each title's top matches among the titles that share a rare person with it."""
    is_rare_person = _is_kind("person") & ~F.col("is_common")
    trait_struct = F.struct(
        "trait", F.expr("TINYINT(kind) AS kind"), F.expr("INT(tie) AS tie")
    )
    cast_sizes = traits.filter(is_rare_person).groupBy("title_id").count()
    wide_titles = materialize(
        cast_sizes.filter(F.col("count") > _WIDEST_CAST).select("title_id")
    )
    narrow_traits = skew_aware_join(traits, wide_titles, "title_id", "left_anti")
    members = (
        narrow_traits.repartition("title_id")
        .groupBy("title_id", "appeal")
        .agg(
            F.collect_list(F.when(~_is_kind("well rated"), trait_struct)).alias("own"),
            F.collect_list(F.when(is_rare_person, F.col("trait"))).alias("people"),
        )
        .select(
            F.explode("people").alias("group"),
            F.col("title_id").alias("member"),
            (F.col("appeal") * weights[-1]).alias("bonus"),
            *(
                F.col("own")[name].alias(f"{name}s")
                for name in ("trait", "kind", "tie")
            ),
        )
    )
    top_matches = find_top_matches_per_group(
        members, weights[:-1], _AFFINITY_SCALE, count
    )
    recommendations = [top_matches.withColumnRenamed("member", "title_id")]
    if not wide_titles.isEmpty():
        wide_traits = materialize(
            skew_aware_join(
                traits.filter("NOT is_common"), wide_titles, "title_id", "left_semi"
            )
        )
        matching_traits = materialize(
            skew_aware_join(
                narrow_traits, wide_traits.select("trait"), "trait", "left_semi"
            )
        )
        candidate_lists = _get_rare_trait_candidates(
            wide_traits, matching_traits.unionByName(wide_traits)
        ).union(_get_rare_trait_candidates(matching_traits, wide_traits))
        pairs = _candidates(candidate_lists, profiles, profiles).filter(
            "title_id != related_title_id"
        )
        recommendations.append(
            _collect_recommendations(_select_top_candidates(pairs, weights, count))
        )
    return recommendations


def _recommend_by_common_traits(
    profiles: DataFrame, weights: list[float], count: int
) -> DataFrame:
    """Return each title's top `count + 1` matches by common traits, which may include itself.

    These scores omit rare-trait affinities and so can be too low. In that case the match is also
    in a rare person's list, or is outranked there by a full list of better matches.
    """
    classified = profiles.withColumn("class", F.xxhash64(F.sort_array("common")))
    by_appeal = [F.desc("appeal"), "title_id"]
    top_per_class = materialize(
        top_n_per_key(classified, ["class"], by_appeal, count + 1)
    )
    representatives = top_per_class.filter("place = 1").select(*profiles.columns)
    classes = top_per_class.filter("place = 1").select("title_id", "class")
    candidate_lists = _get_trait_combination_candidates(representatives, count)
    top_classes = _select_top_candidates(
        _candidates(candidate_lists, representatives, representatives),
        weights,
        count + 1,
    )
    class_members = classes.toDF("captain", "class").join(
        top_per_class.selectExpr("class", "title_id AS related_title_id", "appeal"),
        "class",
    )
    class_matches = top_classes.withColumnRenamed("related_title_id", "captain").drop(
        "appeal"
    )
    top_matches = _select_top_candidates(
        skew_aware_join(class_matches, class_members.drop("class"), "captain", "inner"),
        weights,
        count + 1,
    )
    recommendations = materialize(
        _collect_recommendations(top_matches).join(classes, "title_id").drop("title_id")
    )
    return skew_aware_join(
        classified.select("title_id", "class"), recommendations, "class", "inner"
    ).drop("class")


def _compute_title_appeal(films: Films) -> tuple[DataFrame, int]:
    """Return the titles with their `shelf` and `appeal`, and the total number of titles."""
    shelf = F.xxhash64(F.isnull("title_type"), "title_type", F.sort_array("genres"))
    rating = F.when(F.col("average_rating").between(1, 10), F.col("average_rating"))
    titles = materialize(
        films.titles.join(films.ratings, "title_id", "left").select(
            "title_id",
            "genres",
            shelf.alias("shelf"),
            rating.alias("rating"),
            "number_of_votes",
        )
    )
    total_titles, mean_rating = titles.agg(
        F.count("*"), F.zeroifnull(F.round(F.avg("rating"), 6))
    ).first()
    votes = F.greatest("number_of_votes", F.lit(0)).cast("double")
    appeal = (F.col("rating") - mean_rating) * votes / (votes + PRIOR_VOTES)
    return titles.withColumn("appeal", F.zeroifnull(appeal)), total_titles


def _extract_traits(titles: DataFrame, people: DataFrame) -> DataFrame:
    """Return one row per title and trait, with the title's `appeal`."""
    placeholder = F.lit(0).cast("bigint")

    def make_trait(
        kind: str, person: Column = placeholder, label: Column = placeholder
    ) -> Column:
        parts = F.lit(TRAIT_KINDS.index(kind)), person, label
        return F.struct(*(part.alias(name) for part, name in zip(parts, _TRAIT_KEY)))

    person, shelf = F.col("person_id"), F.col("shelf")
    person_traits = F.array(
        make_trait("person", person), make_trait("person and shelf", person, shelf)
    )
    title_traits = F.concat(
        F.array(make_trait("shelf", label=shelf), make_trait("well rated")),
        F.transform(
            "genres", lambda genre: make_trait("genre", label=F.xxhash64(genre))
        ),
    )
    return (
        skew_aware_join(people, titles, "title_id", "inner")
        .select("title_id", "appeal", F.inline(person_traits))
        .unionByName(titles.select("title_id", "appeal", F.inline(title_traits)))
    )


def _is_kind(kind: str) -> Column:
    return F.col("kind") == TRAIT_KINDS.index(kind)


def _is_person_trait() -> Column:
    return _is_kind("person") | _is_kind("person and shelf")


def _find_shared_traits(traits: DataFrame, total_titles: int, crowd: int) -> DataFrame:
    """Keep traits shared by multiple titles, adding `trait` (hash), `tie` (IDF) and `is_common`."""
    person_title_count = F.max("count").over(
        Window.partitionBy("person_id", _is_person_trait())
    )
    derived_columns = {
        "trait": F.xxhash64(*_TRAIT_KEY),
        "tie": F.round(_AFFINITY_SCALE * F.log(total_titles / F.col("count"))).cast(
            "bigint"
        ),
        "is_common": ~_is_person_trait() | (person_title_count > crowd),
    }
    shared_traits = (
        traits.groupBy(*_TRAIT_KEY)
        .count()
        .filter(F.col("count") > 1)
        .withColumns(derived_columns)
    )
    return skew_aware_join(traits, shared_traits, _TRAIT_KEY, "inner").drop(
        "label", "count"
    )


def _build_title_profiles(traits: DataFrame) -> DataFrame:
    """Return each title's `appeal`, its `common` traits, and their affinities grouped by kind."""
    affinities = (
        F.collect_list(F.when(_is_kind(kind), F.struct("trait", "tie"))).alias(
            f"{kind} ties"
        )
        for kind in TRAIT_KINDS[:-1]
    )
    return (
        traits.filter("is_common")
        .groupBy("title_id", "appeal")
        .agg(F.collect_list("trait").alias("common"), *affinities)
    )


def _get_rare_trait_candidates(query_traits: DataFrame, traits: DataFrame) -> DataFrame:
    """For each rare query trait, return its `kind`, its `tie` and all titles that have it."""
    candidate_lists = traits.filter("NOT is_common").groupBy("trait")
    candidate_lists = candidate_lists.agg(F.collect_list("title_id").alias("offers"))
    matched = skew_aware_join(
        query_traits.filter("NOT is_common"), candidate_lists, "trait", "inner"
    )
    return matched.select(
        "title_id", "offers", "kind", "tie", F.lit(False).alias("is_best")
    )


def _get_top_trait_candidates(
    query_traits: DataFrame, traits: DataFrame, count: int
) -> DataFrame:
    """Return each query trait's top `count + 1` titles (allowing for a self-match), with `tie` 0."""
    top_titles = top_n_per_key(
        traits, ["trait"], [F.desc("appeal"), "title_id"], count + 1
    )
    candidate_lists = top_titles.groupBy("trait").agg(
        F.collect_list("title_id").alias("offers")
    )
    matched = skew_aware_join(query_traits, candidate_lists, "trait", "inner").select(
        "title_id", "offers"
    )
    return matched.withColumns(
        {"kind": F.lit(0), "tie": F.lit(0), "is_best": F.lit(True)}
    )


def _get_trait_combination_candidates(profiles: DataFrame, count: int) -> DataFrame:
    """The best titles of each blend: a set of common people, with a set of genres or a shelf."""
    person_sets = _find_shared_trait_sets(profiles, "person").toDF("title_id", "team")
    shelves = profiles.select("title_id", F.explode(F.col("shelf ties")["trait"]))
    themes = (
        _find_shared_trait_sets(profiles, "genre")
        .union(shelves)
        .toDF("title_id", "theme")
    )
    combinations = materialize(
        profiles.join(person_sets, "title_id")
        .join(themes, "title_id")
        .select("title_id", "appeal", F.xxhash64("team", "theme").alias("trait"))
    )
    return _get_top_trait_candidates(combinations, combinations, count)


def _find_shared_trait_sets(profiles: DataFrame, kind: str) -> DataFrame:
    """Pair each title with the hash of every set of common traits of `kind` that it shares.

    The empty set and singletons need no search. Larger sets are found by intersecting classes of
    titles with identical traits, without expanding any class into pairs of titles.
    """
    trait_sets = profiles.select("title_id", F.col(f"{kind} ties")["trait"]).toDF(
        "owner", "traits"
    )
    trivial_sets = trait_sets.select(
        "owner", F.explode(F.array_append("traits", F.lit(0).cast("bigint")))
    )
    members = trait_sets.filter(F.size("traits") > 1).select(
        "owner", F.explode("traits").alias("item")
    )
    if members.isEmpty():
        return trivial_sets
    similarity_join = SetSimilarityJoin(members, crowd=0)
    pairs = similarity_join.class_pairs()
    for side in ("left", "right"):
        pairs = skew_aware_join(
            pairs, trait_sets.toDF(f"{side}_owner", side), f"{side}_owner", "inner"
        )
    intersections = pairs.select(
        F.xxhash64(F.sort_array(F.array_intersect("left", "right"))).alias("set"),
        F.explode(F.array("left_owner", "right_owner")).alias("captain"),
    ).distinct()
    return trivial_sets.union(
        skew_aware_join(
            similarity_join.classes, intersections, "captain", "inner"
        ).select("owner", "set")
    )


def _candidates(offers: DataFrame, askers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Expand the candidate lists in `offers` into title pairs, with one column per feature.

    Rare-trait affinities come from `offers`. Common-trait affinities are computed by comparing the
    query title's profile in `askers` with the candidate's profile in `profiles`.
    """

    def add_if_shared(acc: Column, entry: Column) -> Column:
        return acc + F.when(
            F.array_contains("common", entry["trait"]), entry["tie"]
        ).otherwise(0)

    kinds = TRAIT_KINDS[:-1]
    rare_affinities = (
        F.sum(F.when(_is_kind(kind), F.col("tie")).otherwise(0)).alias(kind)
        for kind in kinds
    )
    affinities = (
        (
            F.aggregate(f"{kind} ties", F.col(kind), add_if_shared) / _AFFINITY_SCALE
        ).alias(kind)
        for kind in kinds
    )
    # Repartition before exploding: candidates are much cheaper to shuffle as arrays than as pairs.
    pairs = (
        offers.repartition("title_id")
        .withColumn("related_title_id", F.explode("offers"))
        .groupBy("title_id", "related_title_id")
        .agg(*rare_affinities, F.max("is_best").alias("is_best"))
    )
    candidate_profiles = profiles.select(
        F.col("title_id").alias("related_title_id"), "appeal", "common"
    )
    return (
        skew_aware_join(pairs, candidate_profiles, "related_title_id", "inner")
        .join(askers.drop("appeal", "common"), "title_id")
        .select("title_id", "related_title_id", "is_best", *affinities, "appeal")
    )


def _fit_weights(
    traits: DataFrame, profiles: DataFrame, count: int, training_titles: int
) -> list[float]:
    """Fit feature weights on each observed trait's top titles, using all observed affinities."""
    title_people = traits.filter(_is_kind("person")).select("title_id", "person_id")
    holdout = materialize(_sample_holdout_people(title_people, training_titles))
    observed_traits = skew_aware_join(traits, holdout, "title_id", "inner").filter(
        ~(_is_person_trait() & (F.col("person_id") == F.col("hidden")))
    )
    positive_labels = title_people.toDF("related_title_id", "hidden").withColumn(
        "label", F.lit(1.0)
    )
    observed_traits = materialize(observed_traits)
    matching_traits = skew_aware_join(
        traits, observed_traits.select("trait").distinct(), "trait", "left_semi"
    )
    candidate_lists = _get_rare_trait_candidates(
        observed_traits, matching_traits
    ).unionByName(_get_top_trait_candidates(observed_traits, matching_traits, count))
    candidates = _candidates(
        candidate_lists, _build_title_profiles(observed_traits), profiles
    )
    candidates = candidates.filter("is_best AND title_id != related_title_id")
    unlabeled = skew_aware_join(candidates, holdout, "title_id")
    examples = materialize(
        skew_aware_join(
            unlabeled, positive_labels, ["related_title_id", "hidden"]
        ).fillna(0.0)
    )
    if examples.select("label").distinct().count() < 2:
        return [1.0] * len(_FEATURES)
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        examples
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(vectors)
    return [max(round(float(weight), 6), _MIN_WEIGHT) for weight in model.coefficients]


def _sample_holdout_people(title_people: DataFrame, titles: int) -> DataFrame:
    """Sample titles and, for each, hold out one person who has other titles, as `hidden`.

    People are selected by a hash of their titles, so the sample does not depend on person ids.
    """
    careers = title_people.groupBy("person_id").agg(
        F.bit_xor(F.xxhash64("title_id")).alias("career"), F.count("*").alias("titles")
    )
    return (
        skew_aware_join(
            title_people, careers.filter("titles > 1"), "person_id", "inner"
        )
        .filter(F.col("title_id") % HOLDOUT_MODULUS != 0)
        .groupBy("title_id")
        .agg(F.min_by("person_id", F.xxhash64("career", "title_id")).alias("hidden"))
        .orderBy(F.xxhash64("title_id"))
        .limit(titles)
    )
