from collections import Counter
from math import comb

from tablemill.plans.films import job_names, queries
from tests.support import collect_sorted_rows

# Expected canonical job name -> {spelling variant: credit count}. The typos are synthetic.
SPELLINGS = {
    "script": {
        "script": 100,
        "The Script by": 5,
        "scipt": 2,
        "scirpt": 1,
        "Drehbuch": 3,
        "scénario": 30,
        "scnario": 1,
    },
    "novel": {
        'novel "Dust"': 3,
        'Novel: "Rain"': 1,
        "based on the novel by": 1,
        "roman": 1,
    },
    "co-writer": {"co-writer": 9, "(co-writer)": 1, "cowriter": 1},
    "writer": {"writer": 90, "written by": 4, "writer (uncredited)": 1},
    "lead producer": {"lead producer": 50, "led producer": 2, "producer, lead": 1},
    "line producer": {"line producer": 40, "lie producer": 2},
    "head producer": {"head producer": 20},
    "unit 1": {"unit 1": 30},
    "unit 2": {"unit 2": 1},
    "notes": {"notes on " + "a long matter " * 2000: 1, "notes on another": 1},
    "book": {"book": 90},
    "cook": {"cook": 1},
    "waiter": {"waiter": 1},
    "casting": {"casting": 40, "cassing": 1, "castting": 1},
    "costing": {"costing": 1},
    "producer": {"producer": 70},
    "executive producer": {"executive producer": 5, "producer (executive)": 2},
    "director": {"director": 70},
    "second unit director": {"second unit director": 5, "director (second unit)": 2},
    "cinematographer": {"cinematographer": 5, "director of photography": 4},
    "composer": {"composer": 5, "music by": 4},
    "long" * 15: {"long" * 15: 10, "long" * 14 + "lng": 1},
    "脚本": {"脚本": 1},
    "": {"": 2, "by": 1},
}


def credits(spark, rows):
    return spark.createDataFrame(rows, "job string, category string")


def test_merges_typos_synonyms_and_translations_but_not_distinct_jobs(spark):
    jobs = [
        job
        for variants in SPELLINGS.values()
        for job, count in variants.items()
        for _ in range(count)
    ]
    merged_df = job_names.canonicalize_jobs(
        credits(spark, [(job, None) for job in [*jobs, None]])
    )
    assert collect_sorted_rows(merged_df) == sorted(
        (job, count, canonical_name, sum(variants.values()))
        for canonical_name, variants in SPELLINGS.items()
        for job, count in variants.items()
    )


def test_does_not_merge_similar_spellings_across_categories(spark):
    jobs = [("lighting", "camera")] * 30 + [
        ("lighing", "camera"),
        ("lightning", "stunts"),
    ]
    merged_df = job_names.canonicalize_jobs(credits(spark, jobs)).select(
        "job_name", "merged_job"
    )
    assert [name for _, name in collect_sorted_rows(merged_df)] == [
        "lighting",
        "lighting",
        "lightning",
    ]


def test_held_out_spellings_meet_pairwise_precision_and_recall_thresholds(
    spark, data_dir
):
    labels_df = job_names.read_labels(spark, str(data_dir / "sf0.1")).dropna()
    held_out = collect_sorted_rows(
        labels_df.filter(r"label_id % 5 = 0 AND job != '\\N'").select(
            "job", "work_name"
        )
    )
    unlabelled_df = credits(spark, [(job, None) for job, _ in held_out])
    merged_df = job_names.canonicalize_jobs(
        unlabelled_df, labels_df.filter("label_id % 5 != 0")
    )
    canonical_names = dict(
        collect_sorted_rows(merged_df.select("job_name", "merged_job"))
    )

    def count_pairs(keys):
        return sum(comb(count, 2) for count in Counter(keys).values())

    true_positives = count_pairs(
        (canonical_names[job], label) for job, label in held_out
    )
    assert true_positives > 0.9 * count_pairs(
        canonical_names[job] for job, _ in held_out
    )
    assert true_positives > 0.7 * count_pairs(label for _, label in held_out)


def test_reduces_hundreds_of_spellings_to_few_canonical_names(spark, sample_folder):
    merged_rows = collect_sorted_rows(queries.job_synonym_merge(spark, sample_folder))
    assert len(merged_rows) > 500
    assert 15 <= len({name for _, _, name, _ in merged_rows}) <= 30
