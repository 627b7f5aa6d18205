"""cohortlab: cohort and event-study building blocks on Spark DataFrames.

The library builds the test and control arms of a credit-risk experiment from
audit logs and case records, rolls cases up to one row per seller and arm,
derives outcome and response flags, and sums money facts (payment volume,
chargebacks, losses, profit) over day windows before and after each seller's
anchor event.  Every operator is a plain function from DataFrames to a lazy
DataFrame built from built-in Spark expressions, so Catalyst plans the whole
chain and nothing runs until a sink or an action asks for it.
"""

from cohortlab.config import StudyConfig

__all__ = ["StudyConfig"]
