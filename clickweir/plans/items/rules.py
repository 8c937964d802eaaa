"""Default parameters and leaderboard format for the hot items ranking."""

from clickweir.functions.time import HOUR
from clickweir.operators.ranking import LeaderboardFormat

SIZE, SLIDE, TOP = HOUR, 5, 3

# The leaderboard's header, line and footer. The labels read "time", "item ID" and "views".
LEADERBOARD_STYLE = LeaderboardFormat(
    header="时间: %s.0", line="No.%d: 商品ID=%d 浏览量=%d", footer="=" * 23
)
