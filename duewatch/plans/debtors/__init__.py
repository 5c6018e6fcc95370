"""Jobs for related debtors: ownership groups, shared-account networks and duplicate records."""
