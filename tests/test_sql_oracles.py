import pytest

from compare import differences, duck
from helixlake import jobs
from helixlake.operators import manifests, reports, validation
from helixlake.sources import events, inventory

CASES = {
    "path_verdicts": (jobs.path_verdicts, validation.PATH_VERDICTS_SQL),
    "key_sample_ids": (jobs.key_sample_ids, manifests.KEY_SAMPLE_IDS_SQL),
    "zone_keys": (jobs.zone_keys, manifests.ZONE_KEYS_SQL),
    "file_inventory": (jobs.file_inventory, inventory.FILE_INVENTORY_SQL),
    "storage_tier_report": (jobs.storage_tier_report, reports.STORAGE_TIER_REPORT_SQL),
    "tier_bytes_report": (jobs.tier_bytes_report, reports.TIER_BYTES_REPORT_SQL),
    "inventory_zone_usage": (jobs.inventory_zone_usage, reports.INVENTORY_ZONE_USAGE_SQL),
    "duplicate_content_report": (jobs.duplicate_content_report, reports.DUPLICATE_CONTENT_REPORT_SQL),
    "stalled_samples": (jobs.stalled_samples, reports.STALLED_SAMPLES_SQL),
    "parse_events": (jobs.parse_events, events.PARSE_EVENTS_SQL),
    "decoded_keys": (jobs.decoded_keys, events.DECODED_KEYS_SQL),
    "arrival_filter": (jobs.arrival_filter, events.ARRIVAL_FILTER_SQL),
    "arrival_keys": (jobs.arrival_keys, events.ARRIVAL_KEYS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql_oracle(spark, data_root, folder, name):
    query, sql = CASES[name]
    path = f"{data_root}/{folder}"
    assert differences(query(spark, path), duck(path), sql) == ""
