"""Tests that model registration and deployment do not depend on how work is split across runs."""

from metercast.plans import tracking, tracking_sql
from metercast.stores.models import ModelStore
from tests.compare import assert_same_rows, column_values, to_records, run_sql
from tests.tables import add_files, load, model


def test_register_models_is_idempotent(spark, awkward, out):
    tracking.register_models(spark, awkward, out)
    registered = tracking.register_models(spark, awkward, out).toArrow()
    assert_same_rows(registered, run_sql(awkward, tracking_sql.REGISTER_MODELS))
    stored_run_ids = column_values(ModelStore(spark, out).versions.read(), "run_id")
    existing_run_ids = column_values(load(awkward, "forecast_models"), "run_id")
    assert sorted(stored_run_ids) == sorted(
        existing_run_ids + column_values(registered, "run_id")
    )


def test_versions_increment_from_models_published_between_runs(spark, data, out):
    run = {"property_id": 1, "run_state": "SUCCEEDED", "model_uri": "somewhere"}
    add_files(data, training_runs=[run | {"run_id": 1}])
    tracking.register_models(spark, data, out)
    later_runs = [run | {"run_id": 2}, run | {"run_id": 3}]
    add_files(data, training_runs=later_runs, forecast_models=[model(2, version=2)])
    registered = tracking.register_models(spark, data, out).select(
        "run_id", "model_version"
    )
    assert sorted(map(tuple, registered.collect())) == [(1, 1), (3, 3)]


def test_deployment_is_order_independent_and_idempotent(spark, awkward, tmp_path, out):
    models = load(awkward, "forecast_models")
    for batch_index, batch in enumerate(
        [models.slice(2, 3), models.slice(4), models.slice(0, 3)]
    ):
        data = add_files(tmp_path / str(batch_index), forecast_models=batch)
        live_df = tracking.deploy_live_models(spark, data, out)
    assert_same_rows(live_df, run_sql(awkward, tracking_sql.DEPLOY_LIVE_MODELS))
    stored_df = ModelStore(spark, out).live.read().select(*models.column_names)
    assert all(row in to_records(models) for row in to_records(stored_df))
