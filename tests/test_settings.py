"""Critical values, threshold validation and the working folder."""

from __future__ import annotations

import pytest

from pricelens.session import CHECKPOINT_DIR_KEY, output_scope, work_root
from pricelens.settings import STRICT_SETTINGS, EstimationSettings, t_critical


def test_critical_values():
    assert t_critical(0.95) == 1.960201239890626
    assert t_critical(0.90) == 1.6450060180692416
    assert STRICT_SETTINGS.critical_value == 1.6450060180692416
    assert abs(t_critical(0.99) - 2.5763) < 1e-3
    with pytest.raises(ValueError):
        t_critical(1.5)


def test_threshold_validation():
    with pytest.raises(ValueError):
        EstimationSettings(reliable_low=-0.01, reliable_high=-5.0)
    assert EstimationSettings(critical_value=2.0).critical_value == 2.0


def test_work_root_reads_the_session_setting(spark):
    assert work_root(spark) == spark.conf.get(CHECKPOINT_DIR_KEY).rstrip("/")
    assert output_scope(spark) == "default"
