"""Process the loan update feed: current versions, change detection and history that snapshots do not retain.

Updates are ordered by ``exported_at`` and then ``update_id``, regardless of arrival time. Rows with
the same ``update_id`` are duplicates.
"""
