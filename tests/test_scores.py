"""Score parsing against hand-counted tiebreaks, with odd scores included."""

from courtside.operators import scores


def test_tiebreaks_are_counted_per_side(spark):
    # Made-up scores covering the printed forms, plus malformed and missing ones.
    rows = [
        (1, 10, 20, "6-4 7-6(5)"),          # winner takes one tiebreak
        (2, 10, 30, "6-7(3) 7-6(10) 6-4"),  # one each
        (3, 20, 10, "7-6 6-7 7-6(2)"),      # points left out of two sets
        (4, 30, 10, "W/O"),                 # walkover: no sets
        (5, 10, 20, "7-6(4) 2-1 RET"),      # retirement keeps the finished tiebreak
        (6, 20, 30, None),                  # missing score
        (7, 30, 20, "6-6(3)  6-4"),         # level games and a doubled space: no tiebreak
        (8, None, 10, "6-7(1) 6-3 6-2"),    # unknown winner: only the loser is credited
    ]
    current = spark.createDataFrame(rows, "match_num int, winner_id long, loser_id long, score string")
    got = {r.player_id: tuple(r)[1:] for r in scores.tiebreak_record(current).collect()}
    assert got == {
        10: (5, 5, 3, 5 / 8),
        20: (3, 2, 3, 2 / 5),
        30: (1, 1, 1, 0.5),
    }
