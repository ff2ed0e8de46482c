import random
from collections import Counter
from fractions import Fraction

from tallyhouse.operators.apportion import allocate_highest_averages
from tests.support import assert_rows, make_df

SCHEMA = "contest int, party string, votes bigint, house bigint"


def reference_seat_allocation(votes: dict[str, int], total_seats: int) -> Counter:
    """Allocate seats by computing every Sainte-Lague quotient and selecting the largest."""
    quotients = [
        (-Fraction(count, 2 * seat + 1), -count, party)
        for party, count in votes.items()
        for seat in range(total_seats)
    ]
    return Counter(party for _, _, party in sorted(quotients)[:total_seats])


def test_seat_allocation_matches_brute_force_reference(spark):
    rng = random.Random(7)
    contests = [
        ({"a": 5}, 3),
        ({"b": 10, "a": 10, "c": 10}, 4),
        ({"a": 1, "b": 3}, 2),
        ({"a": 3 * 2**58 - 1, "b": 2**58}, 2),
    ]
    for _ in range(200):
        max_votes = rng.choice([4, 30, 10**7])
        votes = {
            party: rng.randint(1, max_votes)
            for party in "abcdefgh"[: rng.randint(1, 8)]
        }
        contests.append((votes, rng.randint(1, 60)))

    rows, expected = [], []
    for contest_id, (votes, total_seats) in enumerate(contests):
        seats = reference_seat_allocation(votes, total_seats)
        rows += [
            (contest_id, party, count, total_seats) for party, count in votes.items()
        ]
        expected += [
            (contest_id, party, count, seats[party]) for party, count in votes.items()
        ]
    result_df = allocate_highest_averages(
        make_df(spark, SCHEMA, rows), ["contest"], "party", "votes", "house"
    )
    assert_rows(result_df, expected)


def test_allocation_scales_to_large_seat_counts(spark):
    df = make_df(spark, SCHEMA, [(1, "a", 3, 400_000_000), (1, "b", 1, 400_000_000)])
    result_df = allocate_highest_averages(df, ["contest"], "party", "votes", "house")
    assert_rows(result_df, [(1, "a", 3, 300_000_000), (1, "b", 1, 100_000_000)])
