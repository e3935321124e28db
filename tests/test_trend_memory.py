"""Tests for the memory usage of changepoint trend forecasts, using synthetic series."""

import tracemalloc

import numpy as np
import pyarrow as pa

from marketframe.forecasting.changepoint import (
    TrendModel,
    TrendSettings,
    _forecast_paths,
)


def test_model_batch_is_not_deserialized_all_at_once():
    days, holidays = np.arange(300), np.array([5])
    model = TrendModel.fit(days, np.sin(days), holidays, TrendSettings())
    fitted_models = pa.array([model._asdict()] * 300 + [None])
    last_days = pa.array([299] * 301)
    _forecast_paths(last_days[:1], fitted_models[:1], holidays, 100)

    tracemalloc.start()
    forecasts = _forecast_paths(last_days, fitted_models, holidays, 100)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < fitted_models.nbytes
    expected = model.predict(np.arange(300, 400), holidays)
    assert forecasts[299].as_py() == {
        name: values.tolist() for name, values in expected.items()
    }
    assert forecasts[300].as_py() == dict.fromkeys(expected, [None] * 100)
