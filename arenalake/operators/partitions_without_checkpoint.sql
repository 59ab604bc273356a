-- Broker topic partitions with no stored non-null consumer offset.
SELECT DISTINCT b.topic, b."partition"
FROM buffer_meta b
WHERE NOT EXISTS (
  SELECT 1 FROM checkpoints c
  WHERE c.topic = b.topic AND c."partition" = b."partition" AND c.last_offset IS NOT NULL)
