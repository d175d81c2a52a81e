"""Accounts that are walked together trade exactly as each would alone."""

import math
import random
from unittest.mock import patch

import pytest

from tapewise.operators import ledgers
from tapewise.plans import trading
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import timestamp_at_minute, write_tables


@pytest.mark.parametrize(
    ("session", "team_size"), [("spark", 1000), ("large_scale_spark", 70)]
)
def test_accounts_with_unlike_thresholds_keep_their_own_trades(
    request, tmp_path, session, team_size
):
    draw = random.Random(3)
    ticks = [
        (seq, draw.choice("AAABC"), draw.uniform(9.5, 10.5), timestamp_at_minute(seq))
        for seq in range(300)
    ]
    sells = [
        *(draw.uniform(0.01, 0.06) for _ in range(200)),
        *[None, 0.0, 0.02, math.inf, math.nan] * 6,
    ]
    accounts = [
        (uid, "", draw.uniform(5, 90), draw.uniform(-0.01, 0.08), sell)
        for uid, sell in enumerate(sells)
    ]
    data_dir = write_tables(tmp_path, ticks=ticks, user_settings=accounts)
    with patch.multiple(ledgers, COHORT_SIZE=4, TEAM_SIZE=team_size):
        trades = trading.closed_loop_backtest(
            request.getfixturevalue(session), data_dir
        )
    assert_same_rows(trades, brute_force.closed_loop_backtest(data_dir))
