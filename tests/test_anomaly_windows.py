"""The windows behind the anomaly scores are computed once."""

from hostpulse.plans import models


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_anomaly_scores_compute_the_windows_once(spark, small_dir, monkeypatch):
    read, moments = [], models._moments
    monkeypatch.setattr(models, "_moments", lambda frame: (read.append(plan_of(frame)), moments(frame))[1])
    scores = models.multivariate_anomaly_scores(spark, small_dir)
    assert scores.count() > 0
    assert "Exchange" not in read[0] and "Exchange" not in plan_of(scores)
