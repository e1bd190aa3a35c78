"""JDBC configuration and the micro-batch appender's write call, without a database."""

from telemetra.sources.jdbc import JdbcConfig, JdbcTable


def test_config_comes_from_the_environment(monkeypatch):
    # Connection settings made up for the test.
    monkeypatch.setenv("TELEMETRA_JDBC_URL", "jdbc:postgresql://db.example:5432/telemetry")
    monkeypatch.setenv("TELEMETRA_JDBC_TABLE", "alerts")
    monkeypatch.setenv("TELEMETRA_JDBC_USER", "writer")
    monkeypatch.setenv("TELEMETRA_JDBC_PASSWORD", "not-a-real-password")
    cfg = JdbcConfig.from_env()
    assert (cfg.url, cfg.table) == ("jdbc:postgresql://db.example:5432/telemetry", "alerts")
    assert cfg.properties() == {"user": "writer", "password": "not-a-real-password"}


class _Writer:
    def __init__(self, log):
        self.log = log

    def mode(self, m):
        self.log.append(("mode", m))
        return self

    def option(self, k, v):
        self.log.append(("option", k, v))
        return self

    def jdbc(self, url, table, properties):
        self.log.append(("jdbc", url, table, properties))


class _Batch:
    def __init__(self, log):
        self.write = _Writer(log)
        self.log = log

    def select(self, *cols):
        self.log.append(("select", cols))
        return self


def test_each_micro_batch_is_appended():
    log = []
    sink = JdbcTable(JdbcConfig("jdbc:x://h/db", "alerts", user="u"), columns=("sensor_id", "alert_reason"),
                     create_column_types="alert_reason VARCHAR(32)")
    sink(_Batch(log), 3)
    assert log[0] == ("select", ("sensor_id", "alert_reason"))
    assert ("mode", "append") in log
    assert ("option", "createTableColumnTypes", "alert_reason VARCHAR(32)") in log
    assert log[-1] == ("jdbc", "jdbc:x://h/db", "alerts", {"user": "u"})
