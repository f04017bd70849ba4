"""The portfolio dashboard: five business questions with commentary and charts, plus denormalized views."""
