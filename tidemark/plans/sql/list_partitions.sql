-- Partitions of every configured topic.
select distinct topic, "partition" from partition_bounds where topic in (select topic from topic_configs)
