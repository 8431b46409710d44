"""The MERGE text of the JDBC upsert (no database is started in tests)."""

from lotstats.sinks.jdbc import merge_statement


def test_merge_updates_matches_inserts_rest_never_deletes():
    sql = merge_statement("ages", "ages_staging", ["date", "property_id"],
                          ["date", "property_id", "vehicle_age", "pickupcode", "dirtbike"])
    assert sql.startswith("MERGE INTO ages t USING ages_staging s ON (t.date = s.date AND t.property_id = s.property_id)")
    assert "WHEN MATCHED THEN UPDATE SET vehicle_age = s.vehicle_age, pickupcode = s.pickupcode, dirtbike = s.dirtbike" in sql
    assert "WHEN NOT MATCHED THEN INSERT (date, property_id, vehicle_age, pickupcode, dirtbike)" in sql
    assert "DELETE" not in sql
