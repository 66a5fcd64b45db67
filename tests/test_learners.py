import threading
import time
from types import SimpleNamespace

from shelfcast.models.learners import frequent_cleanup


def test_concurrent_fits_share_one_gc_thread_that_stops_after_last_fit():
    gc_thread_ids = []
    mock_system = SimpleNamespace(
        gc=lambda: gc_thread_ids.append(threading.get_ident())
    )
    mock_session = SimpleNamespace(_jvm=SimpleNamespace(System=mock_system))
    with frequent_cleanup(mock_session, 0.01), frequent_cleanup(mock_session, 0.01):
        time.sleep(0.5)
        assert len(gc_thread_ids) > 1 and len(set(gc_thread_ids)) == 1

    time.sleep(0.2)
    gc_count = len(gc_thread_ids)
    time.sleep(0.2)
    assert len(gc_thread_ids) == gc_count
