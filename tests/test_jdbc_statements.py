"""SQL of the JDBC event store (no database is reachable in the tests)."""

from tremor.sources import jdbc


def test_insert_ignores_existing_ids():
    sql = jdbc.insert_statement("raw.earthquakes", "raw.earthquakes_staging_7")
    assert sql.startswith("INSERT INTO raw.earthquakes (event_id, magnitude,")
    assert "FROM raw.earthquakes_staging_7" in sql and sql.endswith("ON CONFLICT (event_id) DO NOTHING")
    assert "ingested_at" not in sql


def test_new_rows_query_is_an_anti_join():
    sql = jdbc.new_rows_query("t", "s_1")
    assert "NOT EXISTS (SELECT 1 FROM t t WHERE t.event_id = s.event_id)" in sql


def test_table_definition_keys_and_defaults():
    ddl = jdbc.create_statement("raw.earthquakes")
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS raw.earthquakes (event_id VARCHAR PRIMARY KEY, ")
    for column in ("magnitude DOUBLE PRECISION", "event_time TIMESTAMPTZ", "latitude DOUBLE PRECISION"):
        assert f"{column} NOT NULL" in ddl
    assert "tsunami BOOLEAN DEFAULT FALSE" in ddl and "ingested_at TIMESTAMPTZ DEFAULT NOW()" in ddl
