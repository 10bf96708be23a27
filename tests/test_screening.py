"""Tests for screening jobs that cannot be expressed in SQL. All names are fictional."""

from tests.feed_model import get_feed_model
from tests.store_model import (
    edit_distance,
    normalize_name,
    full_name,
    listed_names,
    words,
)
from tests.support import AttrDict, assert_rows_equal, collect_rows, write_tables
from watchmill.plans import screening


def test_fuzzy_screening_matches_brute_force(spark, data_dir):
    names = {
        (name.subject_type, name.subject_id, normalize_name(full_name(name)))
        for name in listed_names(data_dir)
    }
    expected = set()
    for request in get_feed_model(data_dir).table("search_requests"):
        query = normalize_name(request.name_text)
        candidates = [
            (edit_distance(query, name), subject_id)
            for subject_type, subject_id, name in names
            if subject_type == request.subject_type
            and query
            and name
            and abs(len(query) - len(name)) <= 2
        ]
        if matches := [candidate for candidate in candidates if candidate[0] <= 2]:
            expected.add(
                (
                    request.request_id,
                    *min(matches)[::-1],
                    len({subject_id for _, subject_id in matches}),
                )
            )
    assert_rows_equal(screening.screen_names_fuzzy(spark, data_dir), expected)


def test_fuzzy_screening_counts_each_subject_once_with_shared_or_multiple_names(
    spark, tmp_path
):
    names = [
        (4, "Kim Lee"),
        (5, "Kim Lee"),
        (6, "KIM LEE"),
        (6, "Far Off"),
        (3, "Kim Lee"),
        (3, "Kim Lea"),
        (2, "Kim Lea"),
    ]
    ids = sorted({key for key, _ in names})
    data_dir = write_tables(
        tmp_path,
        persons=[dict(person_id=key) for key in ids],
        subject_facts=[
            dict(
                fact_id=key, subject_id=key, subject_type="PERSON", fact_kind="sanction"
            )
            for key in ids
        ],
        subject_names=[
            dict(name_id=n, subject_id=key, subject_type="PERSON", surname=name)
            for n, (key, name) in enumerate(names)
        ],
        search_requests=[
            dict(request_id=n, subject_type="PERSON", name_text=text)
            for n, text in enumerate(["kim lee", "Tom Lee"])
        ],
    )
    assert_rows_equal(
        screening.screen_names_fuzzy(spark, data_dir), [(0, 3, 0, 5), (1, 3, 2, 4)]
    )


def test_reports_strictest_match_level(spark, tmp_path):
    stored_names = [
        "Philipp Kowalski",
        "José Muñoz",
        "Maria Sokolova",
        "Nikos Lambros",
        "Maria Sokolova",
        "Li Na",
    ]
    expected_by_query = {
        "Kowalski, Philipp": (1, "words", 1),
        "JOSE MUNOZ": (2, "letters", 1),
        "Мария Соколова": (3, "letters", 2),
        "Ковальски Филип": (1, "sound", 1),
        "Nicos Lambroz": (4, "sound", 1),
        "ニコス・ラムブロス": (4, "consonants", 1),
        "Lou Neo": None,
        "Somebody Else": None,
        " ": None,
    }
    data_dir = write_tables(
        tmp_path,
        persons=[dict(person_id=n) for n in range(1, 7)],
        subject_names=[
            dict(
                name_id=n, subject_id=n, subject_type="PERSON", single_string_name=name
            )
            for n, name in enumerate(stored_names, 1)
        ],
        search_requests=[
            dict(request_id=n, subject_type="PERSON", name_text=text)
            for n, text in enumerate(expected_by_query)
        ]
        * 2,
    )
    matches_df = screening.match_names_across_scripts(spark, data_dir).drop(
        "subject_type", "name_id"
    )
    assert_rows_equal(
        matches_df,
        [(n, *match) for n, match in enumerate(expected_by_query.values()) if match],
    )


def test_common_names_match_across_scripts_in_both_directions(spark, tmp_path):
    pairs = {
        "Mikhail Petrov": "Михаил Петров",
        "Ivan Kuznetsov": "Иван Кузнецов",
        "Alexander Sokolov": "Александр Соколов",
        "Christos Theodorou": "Χρήστος Θεοδώρου",
        "Muhammad Ali": "محمد علي",
        "Yusuf al-Rashid": "يوسف الرشيد",
        "David Cohen": "דוד כהן",
        "Avraham Levi": "אברהם לוי",
        "Kim Min-su": "김민수",
        "Park Jisung": "박지성",
        "Rahul Sharma": "राहुल शर्मा",
        "Mei Lin": "メイ・リン",
        "Mohammed Hussein": "Muhammad Husayn",
    }
    non_matching_names = [
        "Ivan Petrov",
        "Mia Lane",
        "Пётр Михайлов",
        "حسن كريم",
        "שרה גולן",
        "최유리",
        "王伟",
    ]
    for direction, (stored_names, queries) in enumerate(
        [(pairs, pairs.values()), (pairs.values(), pairs)]
    ):
        data_dir = write_tables(
            tmp_path / str(direction),
            persons=[dict(person_id=n) for n in range(len(pairs))],
            subject_names=[
                dict(name_id=n, subject_id=n, subject_type="PERSON", surname=name)
                for n, name in enumerate(stored_names)
            ],
            search_requests=[
                dict(request_id=n, subject_type="PERSON", name_text=text)
                for n, text in enumerate(
                    [*queries, *(() if direction else non_matching_names)]
                )
            ],
        )
        matches_df = screening.match_names_across_scripts(spark, data_dir)
        assert_rows_equal(
            matches_df.select("request_id", "subject_id", "candidate_count"),
            [(n, n, 1) for n in range(len(pairs))],
        )


def test_unknown_names_have_low_false_positive_rate(spark, samples, tmp_path):
    model = get_feed_model(str(samples / "sf0.01"))
    names = [
        name
        for name in model.table("subject_names")
        if name.subject_type == "PERSON" and name.subject_id
    ]
    stored_names = [name for name in names if name.subject_id % 2]
    stored_tokens = {
        tuple(words(text))
        for name in stored_names
        for text in (full_name(name), name.original_script_name)
    }
    unknown_names = [
        name for name in names if tuple(words(full_name(name))) not in stored_tokens
    ]
    queries = sorted(
        {
            text
            for name in unknown_names
            for text in (full_name(name), name.original_script_name)
            if text
        }
    )
    data_dir = write_tables(
        tmp_path,
        persons=model.table("persons"),
        subject_names=stored_names,
        search_requests=[
            dict(request_id=n, subject_type="PERSON", name_text=text)
            for n, text in enumerate(queries)
        ],
    )
    assert screening.match_names_across_scripts(spark, data_dir).count() < 0.03 * len(
        queries
    )


def test_held_out_original_script_names_match_with_high_recall_and_precision(
    spark, samples, tmp_path
):
    model = get_feed_model(str(samples / "sf0.01"))
    names = [
        name
        for name in model.table("subject_names")
        if (name.subject_type, name.subject_id) in model.stored
    ]
    held_out_names = {
        name.name_id: name
        for name in names
        if name.original_script_name and full_name(name)
    }
    data_dir = write_tables(
        tmp_path,
        persons=model.table("persons"),
        entities=model.table("entities"),
        subject_names=[AttrDict(name, original_script_name=None) for name in names],
        search_requests=[
            AttrDict(name, request_id=key, name_text=name.original_script_name)
            for key, name in held_out_names.items()
        ],
    )
    matches = collect_rows(screening.match_names_across_scripts(spark, data_dir))
    true_positives = sum(
        row.subject_id == held_out_names[row.request_id].subject_id for row in matches
    )
    assert true_positives / len(held_out_names) > 0.8
    assert true_positives / len(matches) > 0.9
