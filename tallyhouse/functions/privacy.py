"""Column functions for masking PII."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName


def masked_email(email: ColumnOrName) -> Column:
    """'ada@example.org' as 'a***@example.org'. An empty local part shows 'u'; no '@' gives ''."""
    at_pos = F.instr(email, "@")
    initial = F.when(at_pos > 1, F.substring(email, 1, 1)).otherwise("u")
    return F.when(
        at_pos > 0, F.concat(initial, F.lit("***"), F.substr(email, at_pos))
    ).otherwise("")


def pseudonym(user_id: ColumnOrName) -> Column:
    """Return a pseudonymous user name derived only from the user ID."""
    user_name = F.concat(F.lit("user_"), F.lower(user_id))
    return F.when(F.length(user_id) > 0, user_name).otherwise("anonymous_user")
