"""Shared SQL text for reference queries over the delivered tables.

The reference queries state in plain SQL (DuckDB dialect) what several Spark
jobs compute, and the tests compare the two. ``CALLS_CTE`` is the flat call
view of ``factflow.operators.calls.call_view`` written in SQL: ``calls`` has
every delivered row, ``dcalls`` one row per ``record_id``.
"""

CALLS_CTE = r"""
calls AS (
  SELECT record_id,
         received_at AT TIME ZONE 'UTC' AS received_at,
         source_file,
         atendimento.protocolo AS protocol,
         atendimento.avaliacao AS rating_text,
         atendimento.duracao AS duration_text,
         atendimento.operador AS operator,
         atendimento.data AS event_text,
         atendimento.status AS status,
         atendimento.telefoneDiscado AS phone,
         atendimento.detalhes AS detail,
         cliente.cpf AS client,
         canal AS channel,
         CASE WHEN regexp_full_match(atendimento.data, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(atendimento.data, '%d/%m/%Y %H:%M:%S') END AS event_time,
         CASE WHEN regexp_full_match(atendimento.duracao, '\d{2}:\d{2}:\d{2}\.\d{1,3}')
               AND CAST(substr(atendimento.duracao, 1, 2) AS INT) < 24
               AND CAST(substr(atendimento.duracao, 4, 2) AS INT) < 60
               AND CAST(substr(atendimento.duracao, 7, 2) AS INT) < 60
              THEN CAST(substr(atendimento.duracao, 1, 2) AS BIGINT) * 3600
                 + CAST(substr(atendimento.duracao, 4, 2) AS BIGINT) * 60
                 + CAST(substr(atendimento.duracao, 7, 2) AS BIGINT) END AS duration_s,
         CASE WHEN regexp_full_match(atendimento.avaliacao, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN CAST(regexp_replace(atendimento.avaliacao, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating,
         lower(regexp_replace(atendimento.status, '^\s+|\s+$', '', 'g')) AS status_norm
  FROM service_calls
),
dcalls AS (
  SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
"""


def with_calls(body: str) -> str:
    """A reference query over the call views: ``body`` may name calls and dcalls."""
    return "WITH " + CALLS_CTE + body
