"""Usage analytics over the audit log of a business-intelligence server, on Spark.

The package turns the server's audit log and repository tables into a usage
model (sessionized access events, a flattened folder tree, a user directory and
daily licence and group-membership histories) and computes engagement, access
and content-debt metrics on top of it. Every function builds a lazy DataFrame
plan; nothing is collected to the driver.
"""

from auditlens.config import Settings

__all__ = ["Settings"]
