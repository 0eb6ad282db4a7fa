from roadops.plans import states
from roadops.sources.tables import read_table
from tests.oracle import assert_same


def test_latest_state(spark, mid_dir, odd_dir):
    assert_same(states.latest_signal_state(spark, mid_dir), states.LATEST_SIGNAL_STATE_SQL, mid_dir)
    assert_same(states.latest_signal_state(spark, odd_dir), states.LATEST_SIGNAL_STATE_SQL, odd_dir)


def test_flash_status(spark, mid_dir, odd_dir):
    assert assert_same(states.flash_status_publish(spark, mid_dir), states.FLASH_STATUS_SQL, mid_dir) > 0
    assert_same(states.flash_status_publish(spark, odd_dir), states.FLASH_STATUS_SQL, odd_dir)


def test_transitions_and_episodes(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same(states.stream_flash_transitions_batch(spark, d), states.FLASH_TRANSITIONS_SQL, d)
        assert_same(states.flash_episodes(spark, d), states.FLASH_EPISODES_SQL, d)


def test_feed_freshness(spark, small_dir):
    assert_same(states.state_feed_freshness(spark, small_dir), states.STATE_FEED_FRESHNESS_SQL, small_dir)


def test_publish_applies_changes(spark, small_dir):
    st = read_table(spark, small_dir, "signal_states")
    sig = read_table(spark, small_dir, "traffic_signals")
    published = states.flash_set(st, sig, "2024-06-29 12:00:00")
    result = states.publish_flash_status(st, sig, published, "2024-06-30 12:00:00")
    current = states.flash_set(st, sig, "2024-06-30 12:00:00")
    assert sorted(result.table.collect()) == sorted(current.collect())
    new_rows = result.changes.where("change_type = 'new'")
    assert new_rows.where("record_id IS NULL").count() == 0
