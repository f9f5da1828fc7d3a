import pytest

from tallyward import Feed, Settings
from tallyward.config import DEFAULTS


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.yml"
    path.write_text("""
        sla_days: 45
        open_statuses: [waiting]
        feeds:
          - {name: provider_roster, pattern: "r*.xlsx", file_format: xlsx, aliases: {provider_npi: [Id], team_code: }}
        """)
    settings = Settings.from_file(path)
    assert (settings.sla_days, settings.open_statuses) == (45, ("waiting",))
    assert settings.complete_statuses == DEFAULTS.complete_statuses
    (feed,) = settings.feeds
    assert feed.headers_for("provider_npi") == ("provider_npi", "Id")
    assert feed.headers_for("team_code") == ("team_code",)
    assert feed.headers_for("market_name") == ()


@pytest.mark.parametrize(
    ("build", "message"),
    [
        (lambda: Settings(open_statuses=("published",)), "both open and complete"),
        (lambda: Settings(sla_days="a month"), "whole number"),
        (lambda: Settings(forecast_window=0), "at least 1"),
        (lambda: Feed("provider_roster", "*", "pdf", {}), "has format"),
        (
            lambda: Feed("provider_roster", "*", "csv", {"shoe_size": ()}),
            "unknown fields",
        ),
    ],
)
def test_invalid_settings_are_rejected(build, message):
    with pytest.raises(ValueError, match=message):
        build()
