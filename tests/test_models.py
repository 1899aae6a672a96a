"""Tests for the models: accuracy on held-out requests and absence of data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, datediff, lit, to_date, when

from requestlake import dataset
from requestlake.models.addresses import match_addresses
from requestlake.models.close_time import predict_days_to_close
from requestlake.models.duplicates import predict_duplicate_flag
from requestlake.models.forecast import forecast_daily_volume
from requestlake.models.wards import impute_ward
from requestlake.models.zones import cluster_service_zones
from requestlake.snapshot import CITY
from requestlake.storage.scratch import materialize
from tests.support import rows, make_silver, values

MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
MID_APRIL = date(2025, 4, 15)
EARLY_FIELDS = {"created_date": "2025-01-01"}


@pytest.fixture(scope="module")
def silver(spark, test_data):
    return materialize(dataset.silver(spark, str(test_data / "sf0.01")))


@pytest.fixture(scope="module")
def large_silver(spark, test_data):
    return materialize(dataset.silver(spark, str(test_data / "sf0.1")))


def join_ground_truth(predictions_df, silver_df, on="sr_number"):
    return predictions_df.join(silver_df, on).toArrow().to_pandas()


def nullify_columns_since(silver_df, cutoff_date, *columns):
    is_before_cutoff = to_date("created_date") < cutoff_date
    return silver_df.withColumns(
        {name: when(is_before_cutoff, col(name)) for name in columns}
    )


def area_under_curve(scored_pdf):
    scores_by_label = scored_pdf.groupby("duplicate").duplicate_score
    positives = scores_by_label.get_group(True).values
    negatives = scores_by_label.get_group(False).values
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def location_fields(latitude, longitude, **fields):
    return {"latitude": str(latitude), "longitude": str(longitude)} | fields


class TestDaysToClose:
    def test_roughly_halves_error_of_constant_baseline(self, silver):
        scored_pdf = join_ground_truth(predict_days_to_close(silver, MARCH), silver)
        days = (
            scored_pdf.closed_date.dt.normalize()
            - scored_pdf.created_date.dt.normalize()
        ).dt.days
        log_actual = np.log1p(days[days >= 0])
        log_mae = (np.log1p(scored_pdf.predicted_days) - log_actual).abs().mean()
        assert len(scored_pdf) == silver.where(to_date("created_date") >= MARCH).count()
        assert log_mae < 0.52 * (log_actual - log_actual.mean()).abs().mean()

    def test_no_leakage_from_outcome_columns(self, silver):
        masked_df = nullify_columns_since(
            silver, MARCH, "status", "closed_date", "last_modified_date"
        )
        expected = rows(predict_days_to_close(silver, MARCH))
        assert rows(predict_days_to_close(masked_df, MARCH)) == expected

    def test_handles_unseen_categories_and_missing_history(self, spark):
        historical = EARLY_FIELDS | {"closed_date": "2025-01-08"}
        unseen = {"sr_type": "Unheard of", "ward": "99"}
        for requests, expected in [([historical, unseen], 7), ([unseen], 0)]:
            predictions_df = predict_days_to_close(make_silver(spark, requests), MARCH)
            assert values(predictions_df, "predicted_days") == [expected]


class TestDuplicateScore:
    def test_flagged_requests_score_higher(self, silver):
        scored_pdf = join_ground_truth(predict_duplicate_flag(silver, MARCH), silver)
        assert scored_pdf.duplicate_score.between(0, 1).all()
        assert area_under_curve(scored_pdf) > 0.93

    def test_auc_remains_high_for_spatially_dense_requests(self, large_silver):
        wrapped_coordinates = {
            name: col(name) % 0.005 for name in ("latitude", "longitude")
        }
        dense_df = large_silver.withColumns(wrapped_coordinates)
        assert (
            area_under_curve(
                join_ground_truth(predict_duplicate_flag(dense_df, MARCH), dense_df)
            )
            > 0.85
        )

    def test_no_leakage_from_labels_or_future_requests(self, silver):
        masked_df = nullify_columns_since(silver, MARCH, "duplicate").where(
            to_date("created_date") < APRIL
        )
        march_scores = set(rows(predict_duplicate_flag(masked_df, MARCH)))
        assert march_scores and march_scores < set(
            rows(predict_duplicate_flag(silver, MARCH))
        )

    def test_scores_request_without_type_location_or_history(self, spark):
        assert rows(predict_duplicate_flag(make_silver(spark, [{}]), MARCH)) == [
            ("R00000", 0)
        ]


class TestWards:
    def test_predicts_held_out_wards_without_label_leakage(self, silver):
        predictions = rows(impute_ward(silver, APRIL))
        is_correct = [
            ward == predicted for _, ward, predicted in predictions if ward != "Unknown"
        ]
        assert np.mean(is_correct) > 0.95
        masked_df = nullify_columns_since(silver, APRIL, "ward").fillna(
            {"ward": "Unknown"}
        )
        masked_predictions = rows(
            impute_ward(masked_df, APRIL), "sr_number", "predicted_ward"
        )
        assert masked_predictions == [
            (key, predicted) for key, _, predicted in predictions
        ]

    def test_generalizes_to_unseen_coordinates(self, spark):
        rng = np.random.default_rng(0)
        centres = rng.uniform(38.2, 38.5, (48, 2))
        points = rng.uniform(38.2, 38.5, (5000, 2))
        wards = np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)
        requests = [
            location_fields(*point, ward=str(ward))
            for point, ward in zip(points, wards)
        ]
        silver_df = make_silver(
            spark, [EARLY_FIELDS | r for r in requests[:3000]] + requests[3000:]
        )
        assert (
            np.mean(
                [
                    actual == predicted
                    for _, actual, predicted in rows(impute_ward(silver_df, APRIL))
                ]
            )
            > 0.91
        )

    def test_assigns_ward_to_outliers_unless_training_set_is_empty(self, spark):
        outliers = [
            location_fields(0, 0),
            location_fields(1e300, -1e300),
            location_fields("x", 0),
        ]
        for training_records, expected in [
            ([EARLY_FIELDS | location_fields(38.3, -41.2, ward="7")], "7"),
            ([], None),
        ]:
            predictions_df = impute_ward(
                make_silver(spark, training_records + outliers), APRIL
            )
            assert values(predictions_df, "predicted_ward") == [expected] * 2


class TestForecast:
    def test_outperforms_trailing_four_week_mean(self, large_silver):
        age_days = datediff(lit(MID_APRIL), "created_date")
        recent_counts_df = (
            large_silver.where(age_days.between(1, 28))
            .groupBy("owner_department")
            .count()
        )
        forecast_df = forecast_daily_volume(large_silver, MID_APRIL)
        daily_pdf = join_ground_truth(forecast_df, recent_counts_df, "owner_department")
        total_abs_error = (
            (daily_pdf.forecast_requests - daily_pdf.actual_requests).abs().sum()
        )
        assert (
            total_abs_error
            < 0.75 * (daily_pdf["count"] / 28 - daily_pdf.actual_requests).abs().sum()
        )

    def test_no_leakage_from_future_requests(self, silver):
        history_df = silver.where(to_date("created_date") < MID_APRIL)
        forecasts = [
            forecast_daily_volume(df, MID_APRIL) for df in (silver, history_df)
        ]
        assert len({tuple(rows(df.drop("actual_requests"))) for df in forecasts}) == 1

    def test_older_history_affects_forecast(self, silver):
        recent_df = silver.where(datediff(lit(MID_APRIL), "created_date") <= 120)
        full_forecast, recent_forecast = (
            rows(forecast_daily_volume(df, MID_APRIL)) for df in (silver, recent_df)
        )
        assert (
            len(full_forecast) == len(recent_forecast)
            and full_forecast != recent_forecast
        )

    def test_is_robust_to_spikes_and_covers_all_known_departments(self, spark):
        ages_by_department = {"Dormant": [900], "New": [1], "Later": [0]}
        ages_by_department["Steady"] = [*range(1, 85)] * 5 + [2] * 500
        requests = [
            {
                "owner_department": name,
                "created_date": str(MID_APRIL - timedelta(days=age_days)),
            }
            for name in ages_by_department
            for age_days in ages_by_department[name]
        ]
        daily_pdf = forecast_daily_volume(
            make_silver(spark, [*requests, EARLY_FIELDS]), MID_APRIL
        ).toPandas()
        by_department = daily_pdf.groupby(
            "owner_department", dropna=False
        ).forecast_requests
        assert by_department.count().to_dict() == {
            "Dormant": 14,
            "New": 14,
            "Steady": 14,
        }
        assert by_department.get_group("Steady").between(4.5, 7).all()
        assert by_department.get_group("Dormant").eq(0).all()


class TestZones:
    def zoned(self, silver_df) -> pd.DataFrame:
        zoned_pdf = join_ground_truth(cluster_service_zones(silver_df, CITY), silver_df)
        points = zoned_pdf[["latitude", "longitude"]].values
        assigned_centres = zoned_pdf[["centre_latitude", "centre_longitude"]].values
        squared_distances = (
            (points[:, None] - np.unique(assigned_centres, axis=0)) ** 2
        ).sum(axis=2)
        assert squared_distances.shape[1] == zoned_pdf.zone_id.nunique()
        assert np.array_equal(
            ((points - assigned_centres) ** 2).sum(axis=1),
            squared_distances.min(axis=1),
        )
        assert (
            squared_distances.min(axis=1).sum()
            <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
        )
        return zoned_pdf

    def test_clusters_city_into_twelve_compact_zones(self, silver):
        assert set(self.zoned(silver).zone_id) == set(range(12))

    def test_no_empty_zones_when_most_points_coincide(self, spark):
        requests = [location_fields(38.5, -41.5)] * 50 + [
            location_fields(38.5 + n * 1e-7, -41.5) for n in range(11)
        ]
        zoned_pdf = self.zoned(
            make_silver(
                spark,
                [*requests, location_fields(39, -41), location_fields(39.01, -41), {}],
            )
        )
        assert (len(zoned_pdf), set(zoned_pdf.zone_id)) == (62, set(range(12)))

    @pytest.mark.parametrize("distinct", [1, 3])
    def test_zone_count_is_capped_by_distinct_points(self, spark, distinct):
        requests = [location_fields(38 + n / 4, -41.5) for n in range(distinct)] * 2
        assert set(self.zoned(make_silver(spark, requests)).zone_id) == set(
            range(distinct)
        )


class TestAddresses:
    def matches(self, spark, address_latitudes):
        requests = [
            location_fields(latitude, -41.2, street_address=text)
            for text, latitude in address_latitudes
        ]
        return dict(
            rows(
                match_addresses(make_silver(spark, requests)),
                "street_address",
                "address",
            )
        )

    def test_maps_spelling_variants_to_canonical_address(self, spark):
        # Synthetic addresses with intentional misspellings.
        variants = [
            "12 N O'RÖSWICK ST",
            " 12  north o’roswick Street. ",
            "12 N. OROSWICK ST, Apt 4",
            "12 N OROSWICK ST behind\nthe old lane 🚧 " + "gate " * 2000,
            "12 N OROSWICK TREET",
            "12 N OROSWCK ST",
            "12 N OROSWIKC ST",
            "12 N OROSWYCK ST",
            "12 N OROSSWICK ST",
        ]
        address_map = self.matches(spark, [(text, 38.3) for text in variants])
        assert address_map == dict.fromkeys(variants, "12 N OROSWICK ST")

    def test_distinct_addresses_are_not_merged(self, spark):
        nearby = [
            "12 N MORWICK ST",
            "13 N MORWICK ST",
            "12 S MORWICK ST",
            "12 N MORWICK AVE",
        ]
        nearby += [
            "5 W 103RD ST",
            "5 W 113RD ST",
            "5 A ST",
            "5 B ST",
            "TOWN HALL",
            "?",
            "!",
        ]
        nearby += ["7 ELM ST NW", "7 ELM ST SE", "9 PARK LN", "9 PARK LANE AVE"]
        distant = ("12 N TORWICK ST", 38.4)
        address_map = self.matches(spark, [*((text, 38.3) for text in nearby), distant])
        assert all(text == address for text, address in address_map.items())

    def test_strips_trailing_text_only_if_shorter_address_exists_at_same_location(
        self, spark
    ):
        latitudes = {"12 N ST LOUIS": 38.1, "12 N ST CLAIR": 38.2, "5 N ELM ST": 38.3}
        latitudes |= {
            "12 N ST MARY OF THE LAKE AVE": 38.4,
            "5 OLD ST": 38.5,
            "5 OLD ST MARY RD": 38.6,
        }
        variants = {
            "5 N ELM ST NEAR PARK AVE": "5 N ELM ST",
            "12 North St Mary of the Lake Avenue": "12 N ST MARY OF THE LAKE AVE",
        }
        all_latitudes = latitudes | {
            text: latitudes[address] for text, address in variants.items()
        }
        assert (
            self.matches(spark, all_latitudes.items())
            == dict(zip(latitudes, latitudes)) | variants
        )

    def test_fuzzy_match_without_coordinates_requires_much_more_frequent_street(
        self, spark
    ):
        addresses = [
            f"{n} N {name} ST" for n in range(1, 9) for name in ("MORWICK", "TORWICK")
        ]
        address_map = self.matches(
            spark, [(text, None) for text in [*addresses, "3 N MORWIK ST", " "]]
        )
        assert address_map == {text: text for text in addresses} | {
            "3 N MORWIK ST": "3 N MORWICK ST"
        }

    def test_matches_are_consistent_with_request_coordinates(self, large_silver):
        lookup_df = materialize(match_addresses(large_silver))
        requests_pdf = join_ground_truth(lookup_df, large_silver, "street_address")
        request_counts = requests_pdf.groupby("address").address.transform("size")
        assert (request_counts == requests_pdf.address_requests).all()
        in_bounds_pdf = requests_pdf[
            requests_pdf.latitude.between(38, 39)
            & requests_pdf.longitude.between(-42, -41)
        ]
        distinct_counts_pdf = in_bounds_pdf.groupby(["latitude", "longitude"])[
            ["street_address", "address"]
        ].nunique()
        assert (distinct_counts_pdf.address > 1).sum() < 0.02 * (
            distinct_counts_pdf.street_address > 1
        ).sum()
        latitude_ranges = in_bounds_pdf.groupby("address").latitude.agg(np.ptp)
        assert (latitude_ranges > 0.005).mean() < 0.001
