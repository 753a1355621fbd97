from pyspark import cloudpickle

from chatpulse.workers import worker_cache


def test_copies_of_shipped_code_share_one_cache():
    first, second = (cloudpickle.loads(cloudpickle.dumps(worker_cache)) for _ in range(2))
    assert first is not second
    first("test")["key"] = "kept"
    assert second("test") == {"key": "kept"} == worker_cache("test")
