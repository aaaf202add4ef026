"""quorum: bulk analysis of US House and Senate roll-call votes on Spark.

The library turns a crawler's log of stored vote pages and member rosters into
ballots, matched members, per-party tallies, winners, checks and exported files.
Every function is a DataFrame -> DataFrame transformation that handles any number
of votes in one job; nothing is collected to the driver.
"""

__all__ = ["session"]
