"""DataFrame-to-DataFrame operators.

Operators assume that `users` is unique on `user_id`, that `subscriptions` is unique on `subscription_id`,
and that rows sharing an ID in other tables are exact duplicates. `by` always names the grouping
columns of a report, and null keys form their own group.
"""
