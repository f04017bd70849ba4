"""Star schema warehouse: seventeen dimensions, two fact tables, and their loads, audits and reports."""
