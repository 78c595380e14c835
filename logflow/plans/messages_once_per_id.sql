-- Each message id once; copies of an id are identical.
SELECT DISTINCT msg_id, publish_time, sender, value FROM messages
