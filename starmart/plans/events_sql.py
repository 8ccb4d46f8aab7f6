"""DuckDB reference SQL for users' events: their visits, and how far they get towards a purchase."""

VISITS_SQL = """
with timed as (select distinct user_id, ts, event_id from events where user_id is not null and ts is not null),
starts as (
  select *, case when ts - lag(ts) over (partition by user_id order by ts) < interval 30 minute then 0 else 1 end as fresh from timed),
numbered as (select *, sum(fresh) over (partition by user_id order by ts rows unbounded preceding) as visit from starts)
select user_id, min(ts) as visit_start, max(ts) as visit_end, count(distinct event_id) as events_count
from numbered group by user_id, visit
"""

EVENT_FUNNEL_SQL = """
with views as (select distinct user_id, ts as t1 from events where event_type = 'view' and ts is not null),
clicks as (
  select v.user_id, t1, min(ts) as t2 from views v
  left join events e on e.user_id = v.user_id and event_type = 'click' and ts > t1 and ts <= t1 + interval 24 hour group by all),
signups as (
  select v.user_id, t1, t2, min(ts) as t3 from clicks v
  left join events e on e.user_id = v.user_id and event_type = 'signup' and ts > t2 and ts <= t1 + interval 24 hour group by all),
purchases as (
  select v.user_id, t1, t2, t3, min(ts) as t4 from signups v
  left join events e on e.user_id = v.user_id and event_type = 'purchase' and ts > t3 and ts <= t1 + interval 24 hour group by all),
reached as (
  select user_id, unnest([1, 2, 3, 4]) as steps, unnest([t1, t2, t3, t4]) as done from purchases),
best as (select user_id, max(steps) as steps from reached where done is not null group by user_id)
select u.user_id, cast(coalesce(b.steps, 0) as integer) as steps_reached, min(r.done) as reached_at
from (select distinct user_id from events where user_id is not null) u
left join best b using (user_id) left join reached r on r.user_id = b.user_id and r.steps = b.steps
group by all
"""
