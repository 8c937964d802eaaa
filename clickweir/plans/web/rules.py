"""Default parameters and output format for the top URLs ranking."""

from clickweir.functions.time import MINUTE
from clickweir.operators.ranking import LeaderboardFormat

SIZE, SLIDE, TOP = 10 * MINUTE, 5, 5

# A window closes once the max event time is DISORDER seconds past its end (the watermark delay),
# then accepts late requests for another LATENESS seconds.
DISORDER, LATENESS = 1, 60

SESSION_GAP_SECONDS = 30 * MINUTE

# Leaderboard header, line and footer templates. The Chinese labels mean "time" and "visits".
LEADERBOARD_STYLE = LeaderboardFormat(
    header="时间: %s.0", line="No%d: url=%s 访问量=%d", footer="=" * 15
)
