"""The published state: overlapping changes, broken rows, repair, and streams beside the daily run."""

import pytest

from trailgate.operators.audit import ledger_target_drift
from trailgate.operators.reads import NotAllowed, check_read_only
from trailgate.streaming.publish import  stream_withdraw_locations


@pytest.fixture(scope="module")
def src(data_dir):
    return f"{data_dir}/sf0.001"


def _keys(frame, key):
    return {tuple(r) for r in frame.select(*key).collect()}


@pytest.mark.parametrize("text", ["select '${env:HOME}'", "select ${system:user.home}", "select '${spark.app.name}'", "select input_file_name() from published_locations"])
def test_public_queries_see_no_settings_or_paths(text):
    with pytest.raises(NotAllowed):
        check_read_only(text)
