"""loyalspark: a Spark-native engine for loyalty-programme analytics.

The engine follows the lambda principle *all data = precomputed + increment*:

* the batch layer sums purchase points per member and calendar month into a
  monthly balance view with a cut-off time (``operators.balances``);
* the speed layer folds newer purchases into per-month deltas, gated by that
  cut-off (``operators.speed_layer``), and fires campaign offers when the
  balance plus delta crosses a threshold (``operators.campaigns``);
* the ledger keeps members, lifetime accounts and stored offers, with bulk
  enrolment, booking and lookups by card (``operators.ledger``,
  ``operators.lookups``);
* message codecs decode and validate the JSON topics, routing bad messages
  to a rejects output with a reason (``operators.messages``).

Every operator is a DataFrame-to-DataFrame function, so the same code runs in
batch jobs (``plans``) and inside Structured Streaming micro-batches
(``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
