-- Subscribed topics the broker does not carry, and whether they are configured.
with subs as (select distinct group_id, unnest(subscribed_topics) as topic from consumer_groups)
select s.group_id, s.topic, s.topic in (select topic from topic_configs) as in_config
from subs s where s.topic not in (select topic from partition_bounds)
