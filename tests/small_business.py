"""Two batches of synthetic business data, small enough to calculate the expected payouts by hand."""

from tests.support import LandingBuilder, parse_ts

RENAMED_AT = "2022-05-12 00:00:00"


def build_first_batch() -> LandingBuilder:
    landing = LandingBuilder()
    landing.user("u1")
    landing.user("u2")
    landing.restaurant("r1", "Alpha", {"p1": 100, "p2": 250.5})
    landing.restaurant("r2", "Beta", {"p3": 3000})
    landing.courier("c1", "Ivan Petrov")
    landing.courier("c2", "Olga Smirnova")
    landing.courier("c3", "Oleg Orlov")
    landing.order(
        "o1", "u1", "r1", "2022-05-10 12:00:00", [(2, "p1", 100), (1, "p2", 250.5)]
    )
    landing.order("o2", "u2", "r1", "2022-05-10 18:30:00", [(1, "p1", 100)])
    landing.order(
        "o3", "u1", "r2", "2022-05-10 19:00:00", [(1, "p3", 3000)], "CANCELLED"
    )
    landing.order("o4", "u2", "r2", "2022-05-11 13:00:00", [(1, "p3", 3000)])
    landing.bonus("o1", [("p1", 50, 10), ("p2", 0, 12.53)])
    landing.bonus("o4", [("p3", 2500, 25)])
    landing.delivery("d1", "o1", "c1", "2022-05-10 12:40:00.700", 4, 450.5, 10.1)
    landing.delivery("d2", "o2", "c1", "2022-05-10 19:10:00", 5, 100)
    landing.delivery("d3", "o4", "c2", "2022-05-11 13:45:00", 3, 3000, 100)
    landing.delivery("d4", "o3", "c3", "2022-04-30 10:00:00", 5, 10)
    landing.delivery("d5", "o5", "c1", "2022-06-01 00:10:00", 5, 300)
    return landing


def build_both_batches() -> LandingBuilder:
    landing = build_first_batch()
    landing.loaded_at = parse_ts("2022-07-01")
    landing.user("u1", "Anya", saved=RENAMED_AT)
    landing.courier("c3", "Oleg Sokolov", saved=RENAMED_AT)
    landing.restaurant("r1", "Alpha Prime", {"p1": 100, "p2": 250.5}, saved=RENAMED_AT)
    landing.restaurant("r2", "Beta", {"p3": 3100}, saved=RENAMED_AT)
    landing.order(
        "o2",
        "u2",
        "r1",
        "2022-05-10 18:30:00",
        [(1, "p1", 100)],
        "CANCELLED",
        saved=RENAMED_AT,
    )
    landing.order(
        "o5",
        "u1",
        "r1",
        RENAMED_AT,
        [(1, "p1", 100), (2, "p1", "100.00"), (1, "p2", 1), (1, "p2", 2)],
    )
    landing.order("o6", "u1", "r2", "2022-05-13 09:00:00", [])
    landing.bonus("o4", [("p3", 1000, 0)])
    landing.delivery("d2", "o2", "c1", "2022-05-10 19:10:00", 5, 200)
    landing.delivery("d3", "o4", "c1", "2022-05-11 13:45:00", 3, 3000, 100)
    return landing
