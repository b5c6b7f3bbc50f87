"""Layer builders: silver typing, gold star schema, reports and audits."""
