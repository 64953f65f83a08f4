"""Tests for the ML jobs, evaluated on held-out rows and synthetic cases."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

from firmlake import plans
from firmlake.feeds import COMPANY_FEED
from firmlake.plans.companies.documents import get_current_companies
from firmlake.sources.lake import Lake
from tests.builders import (
    address,
    row_multiset,
    make_company,
    run,
    staged,
    make_tree,
    write_tables,
)


def test_industry_prediction_beats_majority_class_baseline(spark, sample_dir):
    rows = plans.industry_group_prediction(spark, sample_dir).collect()
    label_counts = Counter(row.known_group for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    model_correct = sum(row.predicted_group == row.known_group for row in test_rows)
    baseline_correct = sum(
        row.known_group == label_counts.most_common(1)[0][0] for row in test_rows
    )

    assert (model_correct - baseline_correct) / len(test_rows) > 0.35
    assert {row.predicted_group for row in rows} <= set(label_counts)


def test_industry_prediction_uses_only_training_labels(lake_of):
    def make_staged_company(duns, name, sic_code):
        fields = {"primaryName": name, "primaryIndustryCode": {"usSicV4": sic_code}}
        return staged(make_company(duns, industryCodes=[{"code": sic_code}], **fields))

    train_rows = [make_staged_company(f"{n}5", "Пекарня", "2051") for n in range(3)]
    train_rows += [make_staged_company(f"{n}6", "Freight", "4") for n in range(3)]
    mislabeled_rows = [
        make_staged_company(f"{n}0", "ПЕКАРНЯ", "9999") for n in range(9)
    ]
    lake = lake_of(
        ods_datablocks_raw=[
            *train_rows,
            *mislabeled_rows,
            make_staged_company("01", "Fast freight", None),
        ]
    )

    assert row_multiset(run(plans.industry_group_prediction, lake).drop("duns")) == {
        ("train", "20", "20"): 3,
        ("train", "4", "4"): 3,
        ("test", "99", "20"): 9,
        ("unlabeled", None, "4"): 1,
    }


def test_industry_prediction_handles_single_training_row_without_tokens(lake_of):
    blank_company = make_company(
        "5", primaryName="", registeredName="", primaryIndustryCode={"usSicV4": ""}
    )
    lake = lake_of(
        ods_datablocks_raw=[staged(blank_company), staged(make_company("6"))]
    )
    assert row_multiset(
        run(plans.industry_group_prediction, lake), "predicted_group"
    ) == {"": 2}


def test_member_matching_has_high_precision_and_recall_on_test_split(spark, sample_dir):
    company_duns = set(
        row_multiset(
            get_current_companies(Lake(spark, sample_dir).staged(COMPANY_FEED)), "duns"
        )
    )
    rows = (
        plans.member_company_matching(spark, sample_dir)
        .filter("split = 'test'")
        .collect()
    )
    correct_matches = sum(row.matched_duns == row.known_duns for row in rows)

    assert correct_matches / sum(row.matched_duns is not None for row in rows) > 0.95
    assert correct_matches / sum(row.known_duns in company_duns for row in rows) > 0.9


def test_member_matching_uses_attributes_and_ignores_duns(lake_of):
    def make_staged_company(duns, name, street="1 Tower Road"):
        return staged(
            make_company(duns, primaryName=name, primaryAddress=address(street))
        )

    def make_member(duns, name, street="1 TOWER ROAD"):
        return {"duns": duns, "primaryName": name, "primaryAddress": address(street)}

    same_address_rows = [
        make_staged_company(f"t{n}", f"Tenant {n * 7919} Ltd") for n in range(200)
    ]
    ambiguous_rows = [
        make_staged_company(duns, "Twin Ltd", "2 Lane") for duns in ("20", "21")
    ]
    members = [
        make_member(None, "TENANT  39595"),
        None,
        make_member("t10", "Tenant 55433 Ltd"),
        make_member("20", "Twin Ltd", "2 Lane"),
        {"duns": "t11"},
    ]
    trees = [
        staged(make_tree("A", *members), "20260102"),
        staged(make_tree("A", "outdated0")),
    ]
    lake = lake_of(
        ods_datablocks_raw=same_address_rows + ambiguous_rows, ods_familytree_raw=trees
    )

    assert row_multiset(
        run(plans.member_company_matching, lake).drop("tree_staged_id")
    ) == {
        (1, "unlabeled", None, "t5"): 1,
        (3, "test", "t10", "t7"): 1,
        (4, "test", "20", None): 1,
        (5, "test", "t11", None): 1,
    }


def test_member_matching_disambiguates_identical_names_in_small_and_large_blocks(
    lake_of,
):
    def make_record(duns, name, country):
        return make_company(
            duns, primaryName=name, primaryAddress=address("1 Quay", None, country)
        )

    companies = [make_record(f"pair{n}", "Pair Ltd", f"Land {n}") for n in range(2)]
    companies += [make_record(f"crowd{n}", "Crowd Ltd", f"Land {n}") for n in range(60)]
    members = [
        make_record(None, "Pair Ltd", "Land 1"),
        make_record(None, "CROWD", "Land 41"),
    ]
    trees = [staged(make_tree("A", *members))]
    lake = lake_of(
        ods_datablocks_raw=[*map(staged, companies)], ods_familytree_raw=trees
    )

    matches = row_multiset(
        run(plans.member_company_matching, lake), "member_no", "matched_duns"
    )

    assert set(matches) == {(1, "pair1"), (2, "crowd41")}


def test_industry_prediction_uses_tokens_seen_only_once(lake_of):
    def make_staged_company(duns, name, sic_code):
        return staged(
            make_company(
                duns, primaryName=name, primaryIndustryCode={"usSicV4": sic_code}
            )
        )

    train_rows = [
        make_staged_company(f"{n}5", f"word{n}", f"{n}0") for n in range(10, 20)
    ]
    lake = lake_of(
        ods_datablocks_raw=[*train_rows, make_staged_company("new", "word17", None)]
    )
    predictions_df = run(plans.industry_group_prediction, lake).filter("duns = 'new'")
    assert row_multiset(predictions_df, "predicted_group") == {"17": 1}


def test_anomaly_detection_uses_full_history_without_lookahead(spark, tmp_path):
    def make_deliveries(days, duns):
        dates = [datetime(2026, 1, 1) + timedelta(day) for day in days]
        return [
            staged(make_company(duns), f"{date:%Y%m%d}", date + timedelta(1))
            for date in dates
        ]

    past_rows = make_deliveries(range(50), "1")
    future_rows = make_deliveries(range(50, 99), None)
    past_dir = write_tables(tmp_path / "then", ods_datablocks_raw=past_rows)
    full_dir = write_tables(
        tmp_path / "now", ods_datablocks_raw=past_rows + future_rows
    )
    past_result, full_result = (
        row_multiset(plans.delivery_anomaly_detection(spark, data_dir))
        for data_dir in (past_dir, full_dir)
    )
    assert (
        past_result <= full_result
        and max(history for _, _, _, history, *_ in full_result) == 98
    )


def test_anomaly_detection_flags_only_deviations_from_sender_baseline(lake_of):
    rng = Random(6)
    baselines = {
        "large": (120, 0.03, 1),
        "small": (3, 0.03, 1),
        "sloppy": (60, 0.3, 1),
        "slow": (40, 0, 4),
    }
    injected_anomalies = {
        ("large", 10): ((8, 0.03, 1), "volume_drop"),
        ("large", 15): ((120, 0.4, 1), "incomplete"),
        ("small", 12): ((60, 0.03, 1), "volume_spike"),
        ("slow", 20): ((40, 0, 19), "late"),
    }
    rows = []
    for sender, baseline in baselines.items():
        for day in range(1, 26):
            volume, invalid_rate, lag_days = injected_anomalies.get(
                (sender, day), [baseline]
            )[0]
            loaded_at = datetime(2026, 1, day) + timedelta(days=lag_days)
            for _ in range(max(1, int(volume * rng.uniform(0.85, 1.15)))):
                document = make_company(None if rng.random() < invalid_rate else "1")
                rows.append(staged(document, f"202601{day:02d}", loaded_at, sender))
    reloaded_rows = [
        row | {"load_timestamp": datetime(2026, 6, 1)} for row in rows[-40:]
    ] * 9
    lake = lake_of(
        ods_datablocks_raw=[*rows, *reloaded_rows, staged(make_company("1"), "no date")]
    )

    result_df = run(plans.delivery_anomaly_detection, lake)

    assert result_df.count() == 101
    assert row_multiset(result_df.filter("ref_date = 'no date'"), "reasons") == {
        "bad_date": 1
    }
    anomalies_df = result_df.filter("is_anomaly AND history >= 3")
    assert set(row_multiset(anomalies_df, "company_name", "ref_date", "reasons")) == {
        (sender, f"202601{day}", reason)
        for (sender, day), (_, reason) in injected_anomalies.items()
    }


def test_small_deliveries_are_flagged_as_feed_incident_when_many_senders_omit_fields(
    lake_of,
):
    rows = []
    for day in range(1, 21):
        for sender in range(40):
            is_invalid = sender < 16 if day == 13 else sender == day
            document = make_company(None if is_invalid else "1")
            loaded_at = datetime(2026, 1, day + 1)
            rows.append(staged(document, f"202601{day:02d}", loaded_at, str(sender)))

    result_df = run(plans.delivery_anomaly_detection, lake_of(ods_datablocks_raw=rows))

    assert set(
        row_multiset(
            result_df.filter("is_anomaly"), "company_name", "ref_date", "reasons"
        )
    ) == {(str(sender), "20260113", "feed_incident") for sender in range(16)}
