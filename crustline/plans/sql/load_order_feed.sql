-- The accepted messages of the order feed, typed.
SELECT * EXCLUDE (received_at) FROM accepted_messages
