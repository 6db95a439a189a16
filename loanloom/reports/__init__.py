"""Read-only reports: dashboards, revenue, volumes and listings.

Amounts are summed without currency conversion unless a report states otherwise.
"""
