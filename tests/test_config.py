"""Stream configuration from a file."""

import json

from gemlytics.streaming.views import StreamConfig


def test_config_file_expands_environment(tmp_path, monkeypatch):
    monkeypatch.setenv("REPORT_DB_PASSWORD", "not-a-real-secret")  # made up for the test
    conf = {
        "source": {"format": "kafka", "options": {"subscribe": "product_views"}},
        "sink": {"kind": "jdbc", "url": "jdbc:postgresql://db/reports", "password": "${REPORT_DB_PASSWORD}"},
        "checkpoint": "/shared/ck",
    }
    path = tmp_path / "stream.json"
    path.write_text(json.dumps(conf))
    parsed = StreamConfig.from_json_file(str(path))
    assert parsed.sink["password"] == "not-a-real-secret"
    assert parsed.trigger == {"processingTime": "30 seconds"}
    assert parsed.source["options"]["subscribe"] == "product_views"
