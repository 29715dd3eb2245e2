import json

from siltwave.queries import rollups


def _parse(body):
    if body is None:
        return None
    try:
        obj = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict) or not all(isinstance(v, (int, float)) and not isinstance(v, bool)
                                            for v in obj.values()):
        return None
    return {k: float(v) for k, v in obj.items()}


def test_document_payloads_hold_the_unrounded_means(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    hourly = rollups.hourly_documents(spark, folder).collect()
    bodies = {r.path: json.loads(r.body) for r in rollups.serialize_documents(spark, folder).collect()}
    assert hourly
    for r in hourly:
        body = bodies[f"Tanks/{r.devicename}/HourlyData/{r.label}"]
        assert set(body) == set(r.payload)
        assert all(round(v, 1) == body[k] for k, v in r.payload.items())
    for r in rollups.live_documents(spark, folder).collect():
        body = bodies[f"Tanks/{r.devicename}/LiveData"]
        assert {k: round(v, 1) for k, v in r.payload.items()} == body
