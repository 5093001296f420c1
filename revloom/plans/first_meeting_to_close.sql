-- Closed deals of 2025 with their first credited in-period meeting and fractional days to close.
SELECT id, is_won, first_meeting_at, days_to_close FROM closed_meetings
